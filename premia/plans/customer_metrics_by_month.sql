-- uses: customer_daily_fact
-- Customer metrics per month, distinct customers recounted per month.
SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS metric_time,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_customers,
       CAST(sum(active_contract_count) AS BIGINT) AS active_contracts,
       CAST(sum(daily_premium) AS DECIMAL(38, 9)) AS total_daily_premium,
       CAST(sum(acquired_premium) AS DECIMAL(38, 9)) AS total_acquired_premium
FROM customer_daily_fact
GROUP BY 1
