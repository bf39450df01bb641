-- uses: stage_charges, date_dimension, party_dimension, product_group_dimension, transaction_fact
-- Non-NULL values occurring more than once in columns declared unique.
SELECT 'stage_charges' AS model, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count
FROM stage_charges WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'date_dimension', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM date_dimension WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'date_dimension', 'calendar_date', CAST(calendar_date AS VARCHAR), count(*) FROM date_dimension WHERE calendar_date IS NOT NULL GROUP BY calendar_date HAVING count(*) > 1
UNION ALL SELECT 'party_dimension', 'party_id', CAST(party_id AS VARCHAR), count(*) FROM party_dimension WHERE party_id IS NOT NULL GROUP BY party_id HAVING count(*) > 1
UNION ALL SELECT 'party_dimension', 'party_key', CAST(party_key AS VARCHAR), count(*) FROM party_dimension WHERE party_key IS NOT NULL GROUP BY party_key HAVING count(*) > 1
UNION ALL SELECT 'product_group_dimension', 'product_group_id', CAST(product_group_id AS VARCHAR), count(*) FROM product_group_dimension WHERE product_group_id IS NOT NULL GROUP BY product_group_id HAVING count(*) > 1
UNION ALL SELECT 'product_group_dimension', 'product_group_key', CAST(product_group_key AS VARCHAR), count(*) FROM product_group_dimension WHERE product_group_key IS NOT NULL GROUP BY product_group_key HAVING count(*) > 1
UNION ALL SELECT 'transaction_fact', 'transaction_id', CAST(transaction_id AS VARCHAR), count(*) FROM transaction_fact WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
