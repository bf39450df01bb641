-- Contract export with month-first time text parsed to timestamps; blank text is NULL.
SELECT strptime(nullif(regexp_replace(acquisition_date, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '%m/%d/%Y %H:%M') AS acquisition_date,
       strptime(nullif(regexp_replace(started_at, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '%m/%d/%Y %H:%M') AS started_at,
       strptime(nullif(regexp_replace(churned_at, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '%m/%d/%Y %H:%M') AS churned_at,
       user_id,
       CAST(premium AS DECIMAL(38, 9)) AS premium,
       product_group
FROM contract_export
