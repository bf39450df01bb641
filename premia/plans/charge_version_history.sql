-- uses: clean_charges
-- Rows that became current when loaded, cut to those with changed values; each lasts until the next.
WITH loaded AS (
    SELECT *, coalesce(created_at, '-infinity') AS age,
           row_number() OVER (
               PARTITION BY transaction_id, ingested_at
               ORDER BY created_at DESC NULLS LAST, charged_party ASC NULLS FIRST, premium_amount ASC NULLS FIRST,
                        premium_currency ASC NULLS FIRST, raw_status ASC NULLS FIRST
           ) AS place
    FROM clean_charges
),
compared AS (
    SELECT *, max(age) OVER (PARTITION BY transaction_id ORDER BY ingested_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM loaded
    WHERE place = 1
),
became_current AS (
    SELECT *, {'a': created_at, 'b': charged_party, 'c': premium_amount, 'd': premium_currency, 'e': status} AS content
    FROM compared
    WHERE newest_before IS NULL OR age >= newest_before
),
marked AS (
    SELECT *, lag(content) OVER by_load AS content_before, row_number() OVER by_load AS turn
    FROM became_current
    WINDOW by_load AS (PARTITION BY transaction_id ORDER BY ingested_at)
),
versions AS (
    SELECT *, timezone('UTC', ingested_at) AS valid_from
    FROM marked
    WHERE turn = 1 OR content IS DISTINCT FROM content_before
)
SELECT transaction_id, created_at, charged_party, premium_amount, premium_currency, status, valid_from,
       lead(valid_from) OVER by_start AS valid_to,
       lead(valid_from) OVER by_start IS NULL AS is_current
FROM versions
WINDOW by_start AS (PARTITION BY transaction_id ORDER BY valid_from)
