-- uses: premium_ledger, party_dimension
-- Ledger transactions with calendar date key (2024-01-01 to 2036-01-01) and party ID.
SELECT l.transaction_id,
       CASE WHEN l.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2036-01-01'
            THEN CAST(strftime(l.transaction_date, '%Y%m%d') AS BIGINT) END AS date_key,
       p.party_id,
       l.status AS status_key,
       l.transaction_date,
       l.party AS party_key,
       l.premium_currency,
       l.gross_premium_amount,
       l.net_premium_amount
FROM premium_ledger AS l
LEFT JOIN party_dimension AS p ON l.party = p.party_key
