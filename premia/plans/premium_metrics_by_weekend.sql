-- uses: transaction_fact
-- Gross premium and count by weekend flag of the calendar day behind date_key.
SELECT CASE WHEN f.date_key IS NULL THEN NULL ELSE dayofweek(f.transaction_date) IN (0, 6) END AS is_weekend,
       CAST(sum(f.gross_premium_amount) AS DECIMAL(38, 9)) AS total_gross_premium,
       CAST(count(f.transaction_id) AS BIGINT) AS transaction_count
FROM transaction_fact AS f
GROUP BY 1
