-- uses: customer_daily_fact, product_group_dimension
-- Daily all-time acquired premium per category, from its first day to the fact's last day.
WITH f AS (
    SELECT g.product_category, d.calendar_date, d.acquired_premium
    FROM customer_daily_fact AS d
    LEFT JOIN product_group_dimension AS g ON d.product_group_key = g.product_group_key
),
spans AS (
    SELECT product_category, min(calendar_date) AS first_day,
           (SELECT max(calendar_date) FROM customer_daily_fact) AS last_day
    FROM f GROUP BY 1
),
days AS (
    SELECT product_category, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS metric_time
    FROM spans
),
daily AS (
    SELECT product_category, calendar_date, sum(acquired_premium) AS acquired FROM f GROUP BY 1, 2
)
SELECT days.product_category,
       days.metric_time,
       CAST(sum(coalesce(daily.acquired, 0)) OVER (
           PARTITION BY days.product_category ORDER BY days.metric_time
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 9)) AS cumulative_acquired_premium
FROM days
LEFT JOIN daily ON days.product_category IS NOT DISTINCT FROM daily.product_category
               AND days.metric_time = daily.calendar_date
