-- uses: source_row_counts, accepted_rows
SELECT
    table_name, row_count AS rows_read, count(row_id) AS rows_loaded,
    row_count - count(row_id) AS rows_refused
FROM source_row_counts LEFT JOIN accepted_rows USING (table_name)
GROUP BY table_name, row_count
