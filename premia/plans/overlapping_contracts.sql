-- uses: stage_contracts
-- Every unordered pair of a customer's contracts in one group sharing a covered day (as_of 2026-01-01).
WITH c AS (
    SELECT row_number() OVER () AS rid, user_id, product_group, started_at,
           CAST(started_at AS DATE) AS s,
           greatest(CAST(started_at AS DATE), coalesce(CAST(churned_at AS DATE), DATE '2026-01-01')) AS e
    FROM stage_contracts WHERE user_id IS NOT NULL AND product_group IS NOT NULL
)
SELECT a.user_id, a.product_group,
       least(a.started_at, b.started_at) AS start_a,
       greatest(a.started_at, b.started_at) AS start_b,
       CAST(date_diff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS BIGINT) AS overlap_days
FROM c AS a JOIN c AS b
  ON a.user_id = b.user_id AND a.product_group = b.product_group AND a.rid < b.rid
 AND a.s <= b.e AND b.s <= a.e
