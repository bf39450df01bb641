-- uses: transaction_fact
-- Transactions with gross premium below zero.
SELECT transaction_id, gross_premium_amount FROM transaction_fact WHERE gross_premium_amount < 0
