-- uses: transaction_fact
-- The number of distinct currencies when there is more than one.
SELECT CAST(count(DISTINCT premium_currency) AS BIGINT) AS currency_count FROM transaction_fact
HAVING count(DISTINCT premium_currency) > 1
