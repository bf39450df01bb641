-- uses: transaction_fact, party_dimension, date_dimension, customer_daily_fact, product_group_dimension
-- Non-NULL fact keys without a matching dimension row, with the child rows holding them.
SELECT 'transaction_fact' AS model, 'party_key' AS column_name, CAST(f.party_key AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count
FROM transaction_fact AS f WHERE f.party_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party_dimension AS p WHERE p.party_key = f.party_key) GROUP BY f.party_key
UNION ALL SELECT 'transaction_fact', 'date_key', CAST(f.date_key AS VARCHAR), count(*)
FROM transaction_fact AS f WHERE f.date_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM date_dimension AS d WHERE d.date_key = f.date_key) GROUP BY f.date_key
UNION ALL SELECT 'customer_daily_fact', 'product_group_key', CAST(f.product_group_key AS VARCHAR), count(*)
FROM customer_daily_fact AS f WHERE f.product_group_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_group_dimension AS g WHERE g.product_group_key = f.product_group_key) GROUP BY f.product_group_key
