-- uses: stage_contracts, customer_daily_fact, product_group_dimension
-- Distinct customers per month, quarter and year, by product category and over all of them.
WITH days AS (
  SELECT DISTINCT f.user_id, f.product_group_key, date_trunc('month', f.calendar_date) AS month_start FROM customer_daily_fact AS f
), named AS (
  SELECT d.user_id, d.month_start, p.product_category FROM days AS d LEFT JOIN product_group_dimension AS p ON p.product_group_key = d.product_group_key
), periods AS (
  SELECT g.grain, CAST(date_trunc(g.grain, n.month_start) AS DATE) AS period_start, n.* EXCLUDE (month_start)
  FROM named AS n CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) AS g(grain)
)
SELECT grain, period_start, FALSE AS all_categories, product_category, count(DISTINCT user_id) AS active_customers FROM periods GROUP BY ALL
UNION ALL
SELECT grain, period_start, TRUE, NULL, count(DISTINCT user_id) FROM periods GROUP BY ALL
