-- uses: stage_charges
-- Staged rows per cleaned raw status and mapped status.
SELECT raw_status, status, CAST(count(*) AS BIGINT) AS row_count FROM stage_charges GROUP BY 1, 2
