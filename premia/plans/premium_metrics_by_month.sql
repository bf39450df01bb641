-- uses: transaction_fact
-- Finance metrics per UTC month of the transaction date (NULL month kept).
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS metric_time,
       CAST(sum(gross_premium_amount) AS DECIMAL(38, 9)) AS total_gross_premium,
       CAST(sum(net_premium_amount) AS DECIMAL(38, 9)) AS total_net_premium,
       CAST(sum(gross_premium_amount) - sum(net_premium_amount) AS DECIMAL(38, 9)) AS refund_impact,
       CAST(count(transaction_id) AS BIGINT) AS transaction_count
FROM transaction_fact
GROUP BY 1
