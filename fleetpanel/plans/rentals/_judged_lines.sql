-- Every billing line with its parsed amount and its outcome.
WITH texts AS (
    SELECT
        *,
        trim(replace(total_revenue, ',', ''), ' ') AS amount_text,
        trim(replace(insurance_fee, ',', ''), ' ') AS fee_text
    FROM rentals
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(amount_text, '-?[0-9]+([.][0-9]+)?') THEN amount_text::DOUBLE END AS amount,
        CASE WHEN regexp_full_match(fee_text, '-?[0-9]+([.][0-9]+)?') THEN fee_text::DOUBLE END AS fee
    FROM texts
)
SELECT
    * EXCLUDE (amount_text, fee_text, fee),
    CASE
        WHEN is_business IS NOT FALSE THEN 'not_personal'
        WHEN spot_id IN (SELECT spot_id FROM blocked_spots) THEN 'blocked_spot'
        WHEN amount = 0 THEN 'zero_amount'
        WHEN fee = 0 THEN 'zero_fee'
        WHEN amount IS NULL AND amount_text <> '' THEN 'bad_amount'
        WHEN rental_start IS NULL OR rental_end IS NULL THEN 'missing_date'
        WHEN rental_end::DATE < rental_start::DATE THEN 'reversed_dates'
        WHEN spot_id IS NULL OR vehicle_type IS NULL THEN 'missing_key'
        ELSE 'accepted'
    END AS outcome
FROM parsed
