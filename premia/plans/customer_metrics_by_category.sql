-- uses: customer_daily_fact, product_group_dimension
-- Customer metrics per product category (NULL where the group has no dimension row).
SELECT g.product_category,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS active_customers,
       CAST(sum(f.active_contract_count) AS BIGINT) AS active_contracts,
       CAST(sum(f.daily_premium) AS DECIMAL(38, 9)) AS total_daily_premium,
       CAST(sum(f.acquired_premium) AS DECIMAL(38, 9)) AS total_acquired_premium
FROM customer_daily_fact AS f
LEFT JOIN product_group_dimension AS g ON f.product_group_key = g.product_group_key
GROUP BY 1
