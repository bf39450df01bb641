-- Calendar from 2024-01-01 to 2036-01-01 (as_of 2026-01-01 plus ten years), Sunday-based weeks.
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key,
       d AS calendar_date,
       CAST(year(d) AS BIGINT) AS year,
       CAST(quarter(d) AS BIGINT) AS quarter,
       CAST(month(d) AS BIGINT) AS month,
       strftime(d, '%b') AS month_short,
       strftime(d, '%Y-%m') AS year_month,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       CAST(last_day(d) AS DATE) AS month_end_date,
       CAST(strftime(d, '%U') AS BIGINT) AS week_number,
       CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start_date,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2036-01-01', INTERVAL 1 DAY)) AS DATE) AS d)
