-- uses: premium_ledger
-- Monthly refund rate per partner from the ledger.
SELECT party, year_month,
       CAST(coalesce(sum(gross_premium_amount), 0) AS DECIMAL(38, 9)) AS gross_premium,
       CAST(coalesce(sum(net_premium_amount), 0) AS DECIMAL(38, 9)) AS net_premium,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refund_count,
       CAST(coalesce(sum(gross_premium_amount), 0) - coalesce(sum(net_premium_amount), 0) AS DECIMAL(38, 9)) AS refund_amount,
       CASE WHEN coalesce(sum(gross_premium_amount), 0) <> 0
            THEN CAST(coalesce(sum(gross_premium_amount), 0) - coalesce(sum(net_premium_amount), 0) AS DOUBLE)
                 / CAST(sum(gross_premium_amount) AS DOUBLE) END AS refund_rate
FROM premium_ledger GROUP BY party, year_month
