-- uses: star_monthly_encounters
SELECT * FROM star_monthly_encounters WHERE month_name IS NOT NULL
