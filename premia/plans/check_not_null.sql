-- uses: stage_charges, stage_contracts, premium_ledger, date_dimension, party_dimension, product_group_dimension, transaction_fact, customer_daily_fact, monthly_premiums, premium_reconciliation, customer_kpis
-- NULL rows per declared not-null column.
SELECT 'premium_charges' AS model, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS failures FROM premium_charges
UNION ALL SELECT 'stage_charges', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM stage_charges
UNION ALL SELECT 'stage_charges', 'status', count(*) FILTER (WHERE status IS NULL) FROM stage_charges
UNION ALL SELECT 'stage_contracts', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM stage_contracts
UNION ALL SELECT 'premium_ledger', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM premium_ledger
UNION ALL SELECT 'date_dimension', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM date_dimension
UNION ALL SELECT 'date_dimension', 'calendar_date', count(*) FILTER (WHERE calendar_date IS NULL) FROM date_dimension
UNION ALL SELECT 'party_dimension', 'party_id', count(*) FILTER (WHERE party_id IS NULL) FROM party_dimension
UNION ALL SELECT 'party_dimension', 'party_key', count(*) FILTER (WHERE party_key IS NULL) FROM party_dimension
UNION ALL SELECT 'product_group_dimension', 'product_group_id', count(*) FILTER (WHERE product_group_id IS NULL) FROM product_group_dimension
UNION ALL SELECT 'product_group_dimension', 'product_group_key', count(*) FILTER (WHERE product_group_key IS NULL) FROM product_group_dimension
UNION ALL SELECT 'transaction_fact', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM transaction_fact
UNION ALL SELECT 'customer_daily_fact', 'calendar_date', count(*) FILTER (WHERE calendar_date IS NULL) FROM customer_daily_fact
UNION ALL SELECT 'customer_daily_fact', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM customer_daily_fact
UNION ALL SELECT 'customer_daily_fact', 'product_group_key', count(*) FILTER (WHERE product_group_key IS NULL) FROM customer_daily_fact
UNION ALL SELECT 'monthly_premiums', 'party_name', count(*) FILTER (WHERE party_name IS NULL) FROM monthly_premiums
UNION ALL SELECT 'monthly_premiums', 'month', count(*) FILTER (WHERE month IS NULL) FROM monthly_premiums
UNION ALL SELECT 'premium_reconciliation', 'party_name', count(*) FILTER (WHERE party_name IS NULL) FROM premium_reconciliation
UNION ALL SELECT 'premium_reconciliation', 'month', count(*) FILTER (WHERE month IS NULL) FROM premium_reconciliation
UNION ALL SELECT 'customer_kpis', 'calendar_date', count(*) FILTER (WHERE calendar_date IS NULL) FROM customer_kpis
UNION ALL SELECT 'customer_kpis', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM customer_kpis
UNION ALL SELECT 'accounting_close', 'party', count(*) FILTER (WHERE party IS NULL) FROM accounting_close
UNION ALL SELECT 'accounting_close', 'month', count(*) FILTER (WHERE month IS NULL) FROM accounting_close
UNION ALL SELECT 'accounting_close', 'premium', count(*) FILTER (WHERE premium IS NULL) FROM accounting_close
