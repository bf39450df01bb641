-- uses: transaction_fact, party_dimension
-- Gross, net and count per partner name, type and UTC month.
SELECT p.party_name,
       p.party_type,
       strftime(f.transaction_date, '%Y-%m') AS month,
       CAST(round(sum(f.gross_premium_amount), 2) AS DECIMAL(38, 9)) AS gross_premium_amount,
       CAST(round(sum(f.net_premium_amount), 2) AS DECIMAL(38, 9)) AS net_premium_amount,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM transaction_fact AS f
LEFT JOIN party_dimension AS p ON f.party_id = p.party_id
GROUP BY 1, 2, 3
ORDER BY month NULLS FIRST, party_name NULLS FIRST
