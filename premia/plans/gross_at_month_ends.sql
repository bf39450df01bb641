-- uses: charge_version_history
-- Gross premium per partner and charge month as known at each month end from 2024-01 to 2025-12.
SELECT h.charged_party, CAST(date_trunc('month', h.created_at) AS DATE) AS charge_month, CAST(e.month AS DATE) AS end_month,
       sum(CASE WHEN h.status = 'processed' THEN abs(h.premium_amount) ELSE 0 END) AS gross
FROM charge_version_history h
JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) e(month)
  ON h.valid_from < e.month + INTERVAL 1 MONTH AND (h.valid_to IS NULL OR h.valid_to >= e.month + INTERVAL 1 MONTH)
     AND h.created_at < e.month + INTERVAL 1 MONTH
GROUP BY ALL
