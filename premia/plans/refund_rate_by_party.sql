-- uses: transaction_fact
-- Premium given back and its share of gross per partner key.
SELECT party_key,
       CAST(sum(gross_premium_amount) AS DECIMAL(38, 9)) AS gross_premium,
       CAST(count(*) FILTER (WHERE status_key = 'refunded') AS BIGINT) AS refund_count,
       CAST(sum(gross_premium_amount) - sum(net_premium_amount) AS DECIMAL(38, 9)) AS refund_amount,
       CASE WHEN sum(gross_premium_amount) <> 0
            THEN CAST(sum(gross_premium_amount) - sum(net_premium_amount) AS DOUBLE) / CAST(sum(gross_premium_amount) AS DOUBLE) END AS refund_rate
FROM transaction_fact GROUP BY party_key
