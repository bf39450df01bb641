-- uses: stage_charges
-- One row of raw and staged charge defect counts.
SELECT CAST((SELECT count(*) FROM premium_charges) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM premium_charges WHERE transaction_id IS NULL) AS BIGINT) AS null_ids,
       CAST((SELECT count(*) FROM (SELECT transaction_id FROM premium_charges WHERE transaction_id IS NOT NULL
                                   GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS duplicated_ids,
       CAST((SELECT count(*) FROM premium_charges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM premium_charges)) AS BIGINT) AS repeated_rows,
       CAST(count(*) AS BIGINT) AS staged_rows,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_charges,
       CAST(count(*) FILTER (WHERE raw_status = 'process') AS BIGINT) AS status_typos,
       CAST(count(*) FILTER (WHERE status = 'unknown') AS BIGINT) AS unknown_status,
       CAST(count(*) FILTER (WHERE status = 'processed' AND premium_amount < 0) AS BIGINT) AS flipped_signs,
       CAST(count(*) FILTER (WHERE status = 'refunded' AND premium_amount < 0) AS BIGINT) AS negative_refunds
FROM stage_charges
