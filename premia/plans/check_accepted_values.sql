-- uses: stage_charges, customer_daily_fact, monthly_premiums, premium_reconciliation
-- Non-NULL values outside their declared lists.
SELECT 'stage_charges' AS model, 'status' AS column_name, CAST(status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count
FROM stage_charges WHERE status IS NOT NULL AND status NOT IN ('processed', 'refunded', 'failed', 'unknown') GROUP BY status
UNION ALL SELECT 'customer_daily_fact', 'active_contract_count', CAST(active_contract_count AS VARCHAR), count(*)
FROM customer_daily_fact WHERE active_contract_count IS NOT NULL AND active_contract_count NOT IN (1) GROUP BY active_contract_count
UNION ALL SELECT 'premium_reconciliation', 'match_status', CAST(match_status AS VARCHAR), count(*)
FROM premium_reconciliation WHERE match_status IS NOT NULL
  AND match_status NOT IN ('Match', 'Difference', 'Accounting value is missing', 'Finance value is missing') GROUP BY match_status
