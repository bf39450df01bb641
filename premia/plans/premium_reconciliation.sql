-- uses: monthly_premiums
-- Monthly gross per partner against the accounting close, full outer.
SELECT coalesce(lower(f.party_name), a.party) AS party_name,
       coalesce(f.month, a.month) AS month,
       f.gross_premium_amount AS finance_gross_premium,
       f.net_premium_amount AS finance_net_premium,
       a.premium AS accounting_premium,
       CAST(round(coalesce(f.gross_premium_amount, 0) - coalesce(a.premium, 0), 2) AS DECIMAL(38, 9)) AS gross_vs_accounting_diff,
       CAST(round(coalesce(f.gross_premium_amount, 0) - coalesce(f.net_premium_amount, 0), 2) AS DECIMAL(38, 9)) AS refund_impact,
       CASE WHEN a.premium IS NULL THEN 'Accounting value is missing'
            WHEN f.gross_premium_amount IS NULL THEN 'Finance value is missing'
            WHEN abs(round(coalesce(f.gross_premium_amount, 0) - coalesce(a.premium, 0), 2)) < 0.01 THEN 'Match'
            ELSE 'Difference' END AS match_status
FROM monthly_premiums AS f
FULL OUTER JOIN (
    SELECT lower(regexp_replace(party, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS party,
           month,
           CAST(premium AS DECIMAL(38, 9)) AS premium
    FROM accounting_close
) AS a
  ON lower(f.party_name) = a.party AND f.month = a.month
ORDER BY party_name NULLS FIRST, month NULLS FIRST
