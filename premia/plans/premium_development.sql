-- uses: gross_at_month_ends
-- Gross premium of each month at each age; unknown ages grow as the months did that have reached them.
WITH months AS (
    SELECT CAST(month AS DATE) AS month FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) s(month)
),
known AS (
    SELECT m.month, date_diff('month', m.month, e.month) AS age, coalesce(sum(g.gross), 0) AS gross
    FROM months m JOIN months e ON e.month >= m.month
    LEFT JOIN gross_at_month_ends g ON g.charge_month = m.month AND g.end_month = e.month
    GROUP BY ALL
),
growth AS (
    SELECT a.age, CASE WHEN sum(a.gross) = 0 THEN 1 ELSE CAST(sum(b.gross) AS DOUBLE) / CAST(sum(a.gross) AS DOUBLE) END AS factor
    FROM known a JOIN known b ON b.month = a.month AND b.age = a.age + 1
    GROUP BY ALL
),
newest AS (
    SELECT month, max(age) AS age, arg_max(gross, age) AS gross FROM known GROUP BY ALL
)
SELECT month AS month_start, age AS age_months, CAST(gross AS DOUBLE) AS gross_premium, false AS is_projected FROM known
UNION ALL
SELECT n.month, g.age + 1, CAST(n.gross AS DOUBLE) * (SELECT product(f.factor) FROM growth f WHERE f.age BETWEEN n.age AND g.age), true
FROM newest n JOIN growth g ON g.age >= n.age
