-- uses: customer_daily_fact, transaction_fact
-- Monthly gross premium next to cumulative acquired premium, each aggregated on its own.
WITH gross AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS metric_time,
           sum(gross_premium_amount) AS total_gross_premium
    FROM transaction_fact GROUP BY 1
),
cum AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS metric_time,
           arg_min(cumulative, day) AS cumulative_acquired_premium
    FROM (
        SELECT s.day,
               sum(coalesce(t.acquired, 0)) OVER (ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
        FROM (
            SELECT CAST(unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)) AS DATE) AS day
            FROM customer_daily_fact
        ) AS s
        LEFT JOIN (
            SELECT calendar_date, sum(acquired_premium) AS acquired FROM customer_daily_fact GROUP BY 1
        ) AS t ON s.day = t.calendar_date
    ) AS c
    GROUP BY 1
)
SELECT coalesce(gross.metric_time, cum.metric_time) AS metric_time,
       CAST(gross.total_gross_premium AS DECIMAL(38, 9)) AS total_gross_premium,
       CAST(cum.cumulative_acquired_premium AS DECIMAL(38, 9)) AS cumulative_acquired_premium
FROM gross
FULL OUTER JOIN cum ON gross.metric_time IS NOT DISTINCT FROM cum.metric_time
