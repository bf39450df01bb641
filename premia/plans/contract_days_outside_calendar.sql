-- uses: customer_daily_fact
-- Contract-days without a calendar key per product group and year.
SELECT product_group_key, CAST(year(calendar_date) AS BIGINT) AS year,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(daily_premium) AS DECIMAL(38, 9)) AS daily_premium
FROM customer_daily_fact WHERE date_key IS NULL GROUP BY 1, 2
