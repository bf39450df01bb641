-- uses: stage_contracts, customer_daily_fact
-- Spans of covered days with equal contracts, product groups and premium, from single days.
WITH days AS (
  SELECT user_id, calendar_date, count(*) AS contracts, count(DISTINCT product_group_key) AS product_groups,
         CAST(sum(monthly_premium) AS DECIMAL(38, 9)) AS monthly_premium
  FROM customer_daily_fact GROUP BY 1, 2
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, contracts, product_groups, monthly_premium ORDER BY calendar_date) AS n FROM days
)
SELECT user_id, CAST(min(calendar_date) AS DATE) AS valid_from, CAST(max(calendar_date) AS DATE) AS valid_to, contracts, product_groups, monthly_premium,
       DATE '2026-01-01' BETWEEN min(calendar_date) AND max(calendar_date) AS is_current
FROM numbered GROUP BY user_id, contracts, product_groups, monthly_premium, CAST(calendar_date AS DATE) - CAST(n AS INTEGER)
