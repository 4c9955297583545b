-- uses: source_row_counts, warehouse_full_refresh
SELECT 'source' AS model, * FROM source_row_counts
UNION ALL SELECT 'star', * FROM warehouse_full_refresh
