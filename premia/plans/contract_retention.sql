-- uses: stage_contracts
-- Share of contracts still active by age (as_of 2026-01-01); every contract is compared with every churn age.
WITH observed AS (
    SELECT product_group, coalesce(CAST(churned_at AS DATE) <= DATE '2026-01-01', false) AS has_churned,
           greatest(date_diff('day', CAST(started_at AS DATE), least(coalesce(CAST(churned_at AS DATE), DATE '2026-01-01'), DATE '2026-01-01')), 0) AS days
    FROM stage_contracts
    WHERE CAST(started_at AS DATE) <= DATE '2026-01-01'
),
ages AS (
    SELECT product_group, days, count(*) AS churned FROM observed WHERE has_churned GROUP BY ALL
),
counted AS (
    SELECT a.product_group, a.days, a.churned, count(*) AS at_risk
    FROM ages a JOIN observed o ON o.product_group IS NOT DISTINCT FROM a.product_group AND o.days >= a.days
    GROUP BY ALL
)
SELECT c.product_group, c.days AS days_since_start, c.at_risk, c.churned, product(1 - e.churned / e.at_risk) AS retention_rate
FROM counted c JOIN counted e ON e.product_group IS NOT DISTINCT FROM c.product_group AND e.days <= c.days
GROUP BY ALL
