-- uses: customer_daily_fact
-- Contract-days, distinct customers, earned and acquired premium per product group and month.
SELECT product_group_key,
       CAST(date_trunc('month', calendar_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS contract_days,
       CAST(count(DISTINCT user_id) AS BIGINT) AS customers,
       CAST(sum(daily_premium) AS DECIMAL(38, 9)) AS earned_premium,
       CAST(sum(acquired_premium) AS DECIMAL(38, 9)) AS acquired_premium
FROM customer_daily_fact
GROUP BY 1, 2
