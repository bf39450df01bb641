-- uses: clean_charges
-- Newest row per transaction ID with cleaned text, mapped status and UTC/Berlin dates;
-- created_at becomes a plain timestamp holding UTC time.
SELECT transaction_id, created_at, created_date_utc, created_date_berlin, charged_party,
       premium_amount, premium_currency, raw_status, status
FROM (
    SELECT c.*,
           row_number() OVER (
               PARTITION BY transaction_id
               ORDER BY created_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
                        charged_party ASC NULLS FIRST, premium_amount ASC NULLS FIRST,
                        premium_currency ASC NULLS FIRST, raw_status ASC NULLS FIRST
           ) AS version_rank
    FROM clean_charges AS c
) AS ranked
WHERE version_rank = 1
