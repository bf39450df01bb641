-- uses: stage_contracts, customer_daily_fact
-- Monthly premium in force at each month end, and what moved it since the one before.
WITH held AS (
  SELECT user_id, CAST(date_trunc('month', calendar_date) AS DATE) AS m, sum(monthly_premium) AS p
  FROM customer_daily_fact WHERE calendar_date = last_day(calendar_date) AND calendar_date < DATE '2026-01-01' GROUP BY 1, 2
), months AS (
  SELECT CAST(unnest(range((SELECT min(m) FROM held), DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS m
), firsts AS (
  SELECT user_id, min(m) AS first_m FROM held GROUP BY 1
), pairs AS (
  SELECT s.m, f.first_m, coalesce(b.p, 0) AS before, coalesce(h.p, 0) AS now
  FROM months AS s CROSS JOIN firsts AS f
  LEFT JOIN held AS h ON h.m = s.m AND h.user_id = f.user_id
  LEFT JOIN held AS b ON b.m = s.m - INTERVAL 1 MONTH AND b.user_id = f.user_id
)
SELECT m AS month_start, CAST(sum(before) AS DECIMAL(38, 9)) AS opening_premium,
       CAST(sum(CASE WHEN first_m = m THEN now ELSE 0 END) AS DECIMAL(38, 9)) AS new_premium,
       CAST(sum(CASE WHEN first_m < m AND before = 0 THEN now ELSE 0 END) AS DECIMAL(38, 9)) AS returning_premium,
       CAST(sum(CASE WHEN before > 0 AND now > before THEN now - before ELSE 0 END) AS DECIMAL(38, 9)) AS increased_premium,
       CAST(sum(CASE WHEN now > 0 AND now < before THEN before - now ELSE 0 END) AS DECIMAL(38, 9)) AS decreased_premium,
       CAST(sum(CASE WHEN now = 0 THEN before ELSE 0 END) AS DECIMAL(38, 9)) AS lost_premium,
       CAST(sum(now) AS DECIMAL(38, 9)) AS closing_premium
FROM pairs GROUP BY m
