-- uses: stage_charges
-- Staged processed charges with a negative amount, before sign correction.
SELECT transaction_id, created_at, premium_amount, charged_party, status FROM stage_charges
WHERE status = 'processed' AND premium_amount < 0
