-- uses: premium_reconciliation
-- One row: outcome counts and absolute gaps on gross and net bases.
SELECT CAST(count(*) FILTER (WHERE match_status = 'Match') AS BIGINT) AS match_count,
       CAST(count(*) FILTER (WHERE match_status = 'Difference') AS BIGINT) AS difference_count,
       CAST(count(*) FILTER (WHERE match_status = 'Accounting value is missing') AS BIGINT) AS accounting_missing_count,
       CAST(count(*) FILTER (WHERE match_status = 'Finance value is missing') AS BIGINT) AS finance_missing_count,
       CAST(sum(abs(finance_gross_premium - accounting_premium)) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DECIMAL(38, 9)) AS gross_gap,
       CAST(sum(abs(coalesce(finance_net_premium, 0) - accounting_premium)) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DECIMAL(38, 9)) AS net_gap,
       CAST(sum(finance_gross_premium) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DECIMAL(38, 9)) AS gross_base,
       CAST(sum(abs(finance_gross_premium - accounting_premium)) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DOUBLE)
         / nullif(CAST(sum(finance_gross_premium) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DOUBLE), 0) AS gross_gap_share,
       CAST(sum(abs(coalesce(finance_net_premium, 0) - accounting_premium)) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DOUBLE)
         / nullif(CAST(sum(finance_gross_premium) FILTER (WHERE finance_gross_premium IS NOT NULL AND accounting_premium IS NOT NULL) AS DOUBLE), 0) AS net_gap_share
FROM premium_reconciliation
