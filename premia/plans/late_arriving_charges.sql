-- Raw rows loaded in a later UTC month than made, per partner key and month.
SELECT lower(regexp_replace(charged_party, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS party_key,
       strftime(timezone('UTC', created_at), '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(CASE WHEN lower(regexp_replace(status, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('process', 'processed')
                              THEN abs(premium_amount) ELSE 0 END), 0) AS DECIMAL(38, 9)) AS late_gross,
       CAST(max((epoch_us(ingested_at) - epoch_us(created_at)) // 86400000000) AS BIGINT) AS max_delay_days
FROM premium_charges
WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL
  AND date_trunc('month', timezone('UTC', ingested_at)) > date_trunc('month', timezone('UTC', created_at))
GROUP BY 1, 2
