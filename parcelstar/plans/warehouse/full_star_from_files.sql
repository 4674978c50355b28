-- uses: full_star_facts
SELECT *
FROM full_star_facts
ANTI JOIN (FROM property_records WHERE length(county) > 300 OR length(state) > 200 OR length(city) > 200)
    USING (record_no)
