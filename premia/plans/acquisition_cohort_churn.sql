-- uses: stage_contracts
-- Contracts, churned, churn rate and premium per UTC start-month cohort.
SELECT CAST(date_trunc('month', started_at) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(*) FILTER (WHERE NOT is_active) AS BIGINT) AS churned,
       CAST(count(*) FILTER (WHERE NOT is_active) AS DOUBLE) / count(*) AS churn_rate,
       CAST(sum(premium) AS DECIMAL(38, 9)) AS monthly_premium
FROM stage_contracts GROUP BY 1
