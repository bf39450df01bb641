-- uses: read_contract_export
-- Valid contracts (user, start and positive premium), trimmed, with active flag and duration (as_of 2026-01-01).
SELECT regexp_replace(user_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS user_id,
       premium,
       lower(regexp_replace(product_group, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS product_group,
       acquisition_date,
       started_at,
       churned_at,
       churned_at IS NULL AS is_active,
       CAST(date_diff('day', CAST(started_at AS DATE), coalesce(CAST(churned_at AS DATE), DATE '2026-01-01')) AS BIGINT) AS contract_duration_days
FROM read_contract_export
WHERE user_id IS NOT NULL AND started_at IS NOT NULL AND premium IS NOT NULL AND premium > 0
