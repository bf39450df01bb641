-- uses: transaction_fact
-- Gross, net, refund count and share of gross per partner key, plus a grand-total row.
WITH per_party AS (
    SELECT party_key, false AS is_total, sum(gross_premium_amount) AS gross, sum(net_premium_amount) AS net,
           count(*) FILTER (WHERE status_key = 'refunded') AS refund_count
    FROM transaction_fact GROUP BY party_key
),
total AS (
    SELECT CAST(NULL AS VARCHAR) AS party_key, true AS is_total, sum(gross_premium_amount) AS gross,
           sum(net_premium_amount) AS net, count(*) FILTER (WHERE status_key = 'refunded') AS refund_count
    FROM transaction_fact
)
SELECT r.party_key, r.is_total,
       CAST(round(r.gross, 2) AS DECIMAL(38, 9)) AS gross_premium,
       CAST(round(r.net, 2) AS DECIMAL(38, 9)) AS net_premium,
       CAST(r.refund_count AS BIGINT) AS refund_count,
       CASE WHEN r.is_total THEN 1.0 WHEN t.gross <> 0 THEN CAST(r.gross AS DOUBLE) / CAST(t.gross AS DOUBLE) END AS share_of_gross
FROM (SELECT * FROM per_party UNION ALL SELECT * FROM total) AS r, total AS t
