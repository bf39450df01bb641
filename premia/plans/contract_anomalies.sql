-- uses: stage_contracts
-- Staged contracts with a date-mangled ID, a start before acquisition or a premium below 1.00.
SELECT * FROM (
    SELECT user_id, product_group, premium, acquisition_date, started_at,
           coalesce(regexp_full_match(user_id, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]+'), false) AS mangled_id,
           coalesce(started_at < acquisition_date, false) AS start_before_acquisition,
           coalesce(premium < 1.00, false) AS low_premium
    FROM stage_contracts
) WHERE mangled_id OR start_before_acquisition OR low_premium
