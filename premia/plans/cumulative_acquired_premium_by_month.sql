-- uses: customer_daily_fact
-- All-time acquired premium at the earliest covered day of each month.
SELECT CAST(date_trunc('month', day) AS DATE) AS metric_time,
       CAST(arg_min(cumulative, day) AS DECIMAL(38, 9)) AS cumulative_acquired_premium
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
