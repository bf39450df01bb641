-- uses: premium_reconciliation
-- Per close month: outcome counts and the absolute gross gap where both sides exist.
SELECT month,
       CAST(count(*) FILTER (WHERE match_status = 'Match') AS BIGINT) AS match_count,
       CAST(count(*) FILTER (WHERE match_status = 'Difference') AS BIGINT) AS difference_count,
       CAST(count(*) FILTER (WHERE match_status = 'Accounting value is missing') AS BIGINT) AS accounting_missing_count,
       CAST(count(*) FILTER (WHERE match_status = 'Finance value is missing') AS BIGINT) AS finance_missing_count,
       CAST(coalesce(sum(abs(finance_gross_premium - accounting_premium)) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL), 0) AS DECIMAL(38, 9)) AS gross_gap,
       CAST(sum(abs(finance_gross_premium - accounting_premium)) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DOUBLE)
         / nullif(CAST(sum(finance_gross_premium) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DOUBLE), 0) AS gross_gap_share
FROM premium_reconciliation GROUP BY month
