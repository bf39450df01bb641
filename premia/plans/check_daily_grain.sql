-- uses: customer_daily_fact
-- Customer, product group and day combinations occurring more than once.
SELECT user_id, product_group_key, calendar_date, CAST(count(*) AS BIGINT) AS row_count
FROM customer_daily_fact GROUP BY 1, 2, 3 HAVING count(*) > 1
