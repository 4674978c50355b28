-- Each slope is that of a simple regression on what the year leaves unexplained.
-- uses: current_records
WITH points AS (
    SELECT state, county, ln(last_sale_price) AS y, ln(square_footage / 1500) AS x, sale_year - 2020 AS t
    FROM current_records
    WHERE sale_time IS NOT NULL AND last_sale_price >= 1000 AND square_footage BETWEEN 200 AND 20000
        AND state IS NOT NULL AND county IS NOT NULL
),
unexplained AS (SELECT *, x - t * regr_slope(x, t) OVER (PARTITION BY state, county) AS rest FROM points),
by_size AS (SELECT *, regr_slope(y, rest) OVER (PARTITION BY state, county) AS b FROM unexplained),
by_year AS (SELECT *, regr_slope(y - b * x, t) OVER (PARTITION BY state, county) AS c FROM by_size),
fits AS (
    SELECT
        state,
        county,
        exp(avg(y - b * x - c * t)) AS base_price,
        any_value(b) AS size_elasticity,
        exp(any_value(c)) AS yearly_factor,
        1 - var_pop(y - b * x - c * t) / var_pop(y) AS r_squared
    FROM by_year
    WHERE isfinite(b) AND isfinite(c)
    GROUP BY state, county
    HAVING min(y) < max(y) AND min(x) < max(x) AND var_pop(rest) > 1e-10 * var_pop(x)
)
SELECT *
FROM (SELECT state, county, count(*) AS sales FROM points GROUP BY ALL HAVING sales >= 20)
LEFT JOIN fits USING (state, county)
