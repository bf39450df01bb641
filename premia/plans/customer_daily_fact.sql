-- uses: stage_contracts
-- One row per contract and covered day with prorated, acquired and running acquired premium (as_of 2026-01-01).
SELECT CASE WHEN d BETWEEN DATE '2024-01-01' AND DATE '2036-01-01'
            THEN CAST(strftime(d, '%Y%m%d') AS BIGINT) END AS date_key,
       CAST(('0x' || substr(md5(product_group), 1, 15)) AS BIGINT) AS product_group_id,
       d AS calendar_date,
       user_id,
       product_group AS product_group_key,
       premium AS monthly_premium,
       CAST(CAST((2 * CAST(premium * 100 AS BIGINT) * 10000 + dayofmonth(last_day(d)))
                 // (2 * dayofmonth(last_day(d))) AS DECIMAL(18, 0)) * 0.000001 AS DECIMAL(38, 9)) AS daily_premium,
       CAST(1 AS BIGINT) AS active_contract_count,
       acquired AS acquired_premium,
       CAST(sum(acquired) OVER (
           PARTITION BY user_id
           ORDER BY d, product_group NULLS FIRST, s, premium, e NULLS FIRST, a NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 9)) AS accumulated_acquired_premium,
       a AS acquisition_date,
       s AS contract_start_date,
       e AS contract_end_date,
       is_active
FROM (
    SELECT c.*, CAST(CASE WHEN d = s THEN premium ELSE 0 END AS DECIMAL(38, 9)) AS acquired
    FROM (
        SELECT user_id, product_group, premium, is_active,
               CAST(acquisition_date AS DATE) AS a,
               CAST(started_at AS DATE) AS s,
               CAST(churned_at AS DATE) AS e,
               CAST(unnest(generate_series(CAST(started_at AS DATE),
                    greatest(CAST(started_at AS DATE), coalesce(CAST(churned_at AS DATE), DATE '2026-01-01')),
                    INTERVAL 1 DAY)) AS DATE) AS d
        FROM stage_contracts
    ) AS c
) AS days
