-- uses: stage_contracts
-- Contracts, premium, churned and churn rate per product group, by premium descending.
SELECT product_group,
       CAST(count(*) AS BIGINT) AS contracts,
       CAST(sum(premium) AS DECIMAL(38, 9)) AS monthly_premium,
       CAST(count(*) FILTER (WHERE NOT is_active) AS BIGINT) AS churned,
       CAST(count(*) FILTER (WHERE NOT is_active) AS DOUBLE) / count(*) AS churn_rate
FROM stage_contracts GROUP BY 1
ORDER BY monthly_premium DESC NULLS LAST, product_group NULLS FIRST
