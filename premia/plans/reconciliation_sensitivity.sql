-- uses: stage_charges, party_dimension
-- Reconciliation outcome per time basis (UTC or Berlin months) and with or without sign correction.
WITH scenarios AS (
    SELECT * FROM (VALUES ('UTC', true), ('UTC', false), ('Europe/Berlin', true), ('Europe/Berlin', false)) AS s(time_basis, sign_corrected)
),
finance AS (
    SELECT s.time_basis, s.sign_corrected, lower(p.party_name) AS party,
           strftime(CASE WHEN s.time_basis = 'UTC' THEN c.created_date_utc ELSE c.created_date_berlin END, '%Y-%m') AS month,
           round(sum(CASE WHEN c.status = 'processed' THEN (CASE WHEN s.sign_corrected THEN abs(c.premium_amount) ELSE c.premium_amount END) ELSE 0 END), 2) AS gross
    FROM stage_charges AS c
    CROSS JOIN scenarios AS s
    LEFT JOIN party_dimension AS p ON c.charged_party = p.party_key
    GROUP BY 1, 2, 3, 4
),
close AS (
    SELECT s.time_basis, s.sign_corrected, lower(regexp_replace(a.party, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS party,
           a.month, CAST(a.premium AS DECIMAL(38, 9)) AS accounting
    FROM accounting_close AS a CROSS JOIN scenarios AS s
),
rows AS (
    SELECT coalesce(f.time_basis, a.time_basis) AS time_basis,
           coalesce(f.sign_corrected, a.sign_corrected) AS sign_corrected,
           CASE WHEN a.accounting IS NULL THEN 'Accounting value is missing'
                WHEN f.gross IS NULL THEN 'Finance value is missing'
                WHEN abs(round(coalesce(f.gross, 0) - coalesce(a.accounting, 0), 2)) < 0.01 THEN 'Match'
                ELSE 'Difference' END AS match_status,
           CASE WHEN f.gross IS NOT NULL AND a.accounting IS NOT NULL THEN abs(f.gross - a.accounting) END AS gap
    FROM finance AS f
    FULL OUTER JOIN close AS a
      ON f.time_basis = a.time_basis AND f.sign_corrected = a.sign_corrected AND f.party = a.party AND f.month = a.month
)
SELECT time_basis, sign_corrected,
       CAST(count(*) FILTER (WHERE match_status = 'Match') AS BIGINT) AS match_count,
       CAST(count(*) FILTER (WHERE match_status = 'Difference') AS BIGINT) AS difference_count,
       CAST(coalesce(sum(gap), 0) AS DECIMAL(38, 9)) AS gross_gap
FROM rows GROUP BY 1, 2
