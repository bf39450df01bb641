-- uses: transaction_fact, party_dimension
-- Finance metrics per partner display name from the party dimension.
SELECT p.party_name,
       CAST(sum(f.gross_premium_amount) AS DECIMAL(38, 9)) AS total_gross_premium,
       CAST(sum(f.net_premium_amount) AS DECIMAL(38, 9)) AS total_net_premium,
       CAST(sum(f.gross_premium_amount) - sum(f.net_premium_amount) AS DECIMAL(38, 9)) AS refund_impact,
       CAST(count(f.transaction_id) AS BIGINT) AS transaction_count
FROM transaction_fact AS f
LEFT JOIN party_dimension AS p ON f.party_key = p.party_key
GROUP BY 1
