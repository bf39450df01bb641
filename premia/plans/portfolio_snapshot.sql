-- uses: stage_contracts
-- One row of portfolio counts and premium figures; the mean is rounded half up in whole cents.
SELECT CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE NOT is_active) AS BIGINT) AS churned,
       CAST(count(*) FILTER (WHERE NOT is_active) AS DOUBLE) / count(*) AS churn_rate,
       CAST(sum(premium) AS DECIMAL(38, 9)) AS total_premium,
       CAST(sum(premium) FILTER (WHERE is_active) AS DECIMAL(38, 9)) AS active_premium,
       CAST(CAST((2 * CAST(sum(premium) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(38, 9)) AS avg_premium,
       CAST(min(premium) AS DECIMAL(38, 9)) AS min_premium,
       CAST(max(premium) AS DECIMAL(38, 9)) AS max_premium
FROM stage_contracts
