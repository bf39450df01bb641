-- uses: stage_charges
-- Staged charges whose Berlin month differs from the UTC month.
SELECT transaction_id, created_at,
       strftime(created_date_utc, '%Y-%m') AS utc_month,
       strftime(created_date_berlin, '%Y-%m') AS berlin_month,
       charged_party, status,
       CAST(CASE WHEN status = 'processed' THEN abs(premium_amount) ELSE 0 END AS DECIMAL(38, 9)) AS gross_premium_amount
FROM stage_charges
WHERE strftime(created_date_utc, '%Y-%m') <> strftime(created_date_berlin, '%Y-%m')
