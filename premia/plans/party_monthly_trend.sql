-- uses: monthly_premiums
-- Month-over-month change of gross premium per partner name; a gap month gives NULL.
SELECT m.party_name, m.month, m.gross_premium_amount,
       p.gross_premium_amount AS prev_gross,
       CAST(m.gross_premium_amount - p.gross_premium_amount AS DECIMAL(38, 9)) AS change,
       CASE WHEN p.gross_premium_amount <> 0
            THEN CAST(m.gross_premium_amount - p.gross_premium_amount AS DOUBLE) / CAST(p.gross_premium_amount AS DOUBLE) END AS change_rate
FROM monthly_premiums AS m
LEFT JOIN monthly_premiums AS p
  ON p.party_name = m.party_name
 AND p.month = strftime(CAST(strptime(m.month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE m.party_name IS NOT NULL AND m.month IS NOT NULL
