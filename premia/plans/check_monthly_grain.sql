-- uses: monthly_premiums
-- Partner name and month pairs occurring more than once.
SELECT party_name, month, CAST(count(*) AS BIGINT) AS row_count FROM monthly_premiums GROUP BY 1, 2 HAVING count(*) > 1
