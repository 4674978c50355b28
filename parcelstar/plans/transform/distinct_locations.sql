-- uses: dim_location
SELECT * EXCLUDE (location_id) FROM dim_location
