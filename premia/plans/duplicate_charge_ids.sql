-- Raw IDs on more than one row, with distinct versions (NULLs equal) and time range.
SELECT transaction_id,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (created_at, charged_party, premium_amount, premium_currency, status)) AS BIGINT) AS versions,
       timezone('UTC', min(created_at)) AS first_created_at,
       timezone('UTC', max(created_at)) AS last_created_at
FROM premium_charges WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
