-- uses: gross_at_month_ends
-- Each month's own premium at its end, and what earlier months gained or lost since the month end before.
WITH pairs AS (
    SELECT charged_party, charge_month, end_month, gross AS change FROM gross_at_month_ends
    UNION ALL
    SELECT charged_party, charge_month, CAST(end_month + INTERVAL 1 MONTH AS DATE), -gross FROM gross_at_month_ends
    WHERE end_month < DATE '2025-12-01'
),
booked AS (
    SELECT charged_party AS party_key, strftime(end_month, '%Y-%m') AS booking_month,
           coalesce(sum(change) FILTER (charge_month = end_month), 0) AS current_premium,
           coalesce(sum(change) FILTER (charge_month < end_month), 0) AS prior_adjustment
    FROM pairs
    GROUP BY ALL
)
SELECT *, current_premium + prior_adjustment AS booked_premium
FROM booked
WHERE current_premium <> 0 OR prior_adjustment <> 0
