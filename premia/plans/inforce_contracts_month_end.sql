-- uses: customer_daily_fact, product_group_dimension
-- Contracts, customers and monthly premium in force on each month's last day up to as_of 2026-01-01.
SELECT f.calendar_date AS month_end,
       g.product_category,
       CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS customers,
       CAST(sum(f.monthly_premium) AS DECIMAL(38, 9)) AS monthly_premium_in_force
FROM customer_daily_fact AS f
LEFT JOIN product_group_dimension AS g ON f.product_group_key = g.product_group_key
WHERE f.calendar_date = last_day(f.calendar_date) AND f.calendar_date <= DATE '2026-01-01'
GROUP BY 1, 2
