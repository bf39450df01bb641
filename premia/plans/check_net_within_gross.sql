-- uses: transaction_fact
-- Transactions whose net premium exceeds gross premium.
SELECT transaction_id, gross_premium_amount, net_premium_amount FROM transaction_fact
WHERE net_premium_amount > gross_premium_amount
