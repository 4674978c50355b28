-- uses: dated_records
WITH facts AS (SELECT state, date_trunc('month', sale_date)::DATE AS sale_month, price FROM dated_records),
months AS (
    SELECT state, unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM facts
    WHERE state IS NOT NULL
    GROUP BY state
),
trend AS (
    SELECT
        months.state,
        month_start,
        count(*) FILTER (sale_month = month_start) AS sales,
        avg(price) FILTER (sale_month = month_start) AS avg_price,
        count(sale_month) AS sales_12m,
        avg(price) AS avg_price_12m
    FROM months
    LEFT JOIN facts ON facts.state = months.state AND sale_month BETWEEN month_start - INTERVAL 11 MONTH AND month_start
    GROUP BY ALL
)
SELECT *, avg_price_12m / lag(avg_price_12m, 12) OVER (PARTITION BY state ORDER BY month_start) AS year_factor
FROM trend
