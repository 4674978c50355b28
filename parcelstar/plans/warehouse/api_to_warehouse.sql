-- uses: daily_star_rows
SELECT * EXCLUDE (is_loaded) FROM daily_star_rows WHERE is_loaded
