-- uses: customer_daily_fact, product_group_dimension
-- Contract-days with calendar attributes (2024-01-01 to 2036-01-01) and product group name and category.
SELECT f.contract_start_date,
       f.contract_end_date,
       cal.calendar_date,
       cal.year,
       cal.quarter,
       cal.month,
       cal.month_short,
       cal.month_start_date,
       cal.year_month,
       cal.week_number,
       cal.is_weekend,
       cal.week_start_date,
       g.product_group_key,
       g.product_group_name,
       g.product_category,
       f.user_id,
       f.active_contract_count,
       f.daily_premium,
       f.monthly_premium,
       f.acquired_premium,
       f.accumulated_acquired_premium
FROM customer_daily_fact AS f
LEFT JOIN (
    SELECT d AS calendar_date,
           CAST(year(d) AS BIGINT) AS year,
           CAST(quarter(d) AS BIGINT) AS quarter,
           CAST(month(d) AS BIGINT) AS month,
           strftime(d, '%b') AS month_short,
           CAST(date_trunc('month', d) AS DATE) AS month_start_date,
           strftime(d, '%Y-%m') AS year_month,
           CAST(strftime(d, '%U') AS BIGINT) AS week_number,
           dayofweek(d) IN (0, 6) AS is_weekend,
           CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start_date
    FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2036-01-01', INTERVAL 1 DAY)) AS DATE) AS d)
) AS cal ON f.calendar_date = cal.calendar_date
LEFT JOIN product_group_dimension AS g ON f.product_group_key = g.product_group_key
