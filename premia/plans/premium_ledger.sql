-- uses: stage_charges
-- Sign-corrected, gross and net premium per staged charge, with UTC periods.
SELECT transaction_id,
       created_at,
       CAST(created_at AS DATE) AS transaction_date,
       strftime(CAST(created_at AS DATE), '%Y-%m') AS year_month,
       CAST(year(created_at) AS BIGINT) AS transaction_year,
       CAST(month(created_at) AS BIGINT) AS transaction_month_num,
       charged_party AS party,
       premium_currency,
       status,
       raw_status,
       CAST(CASE WHEN status = 'processed' AND premium_amount < 0 THEN abs(premium_amount)
                 ELSE premium_amount END AS DECIMAL(38, 9)) AS corrected_premium_amount,
       CAST(CASE WHEN status = 'processed' THEN abs(premium_amount)
                 WHEN status = 'refunded' THEN -premium_amount
                 ELSE 0 END AS DECIMAL(38, 9)) AS net_premium_amount,
       CAST(CASE WHEN status = 'processed' THEN abs(premium_amount)
                 ELSE 0 END AS DECIMAL(38, 9)) AS gross_premium_amount
FROM stage_charges
