WITH lots AS (
    SELECT *
    FROM promotion_trials
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY assigned_at, trial_id) = 1
), outcomes AS (
    SELECT category_id, treated, EXISTS (
        SELECT 1 FROM view_bookings
        WHERE view_bookings.listing_id = lots.listing_id AND booked_at >= assigned_at
    ) AS booked
    FROM lots
    JOIN listings ON listings.listing_id = lots.listing_id
), arms AS (
    SELECT category_id, count(*) FILTER (treated) AS treated_listings,
        count(*) FILTER (treated AND booked) AS treated_booked,
        count(*) FILTER (NOT treated) AS control_listings,
        count(*) FILTER (NOT treated AND booked) AS control_booked,
        avg(booked::INTEGER) AS p
    FROM outcomes
    GROUP BY category_id
)
SELECT * EXCLUDE (p), 100 * treated_booked / nullif(treated_listings, 0) AS treated_pct,
    100 * control_booked / nullif(control_listings, 0) AS control_pct,
    treated_pct - control_pct AS uplift_points,
    uplift_points / 100 / nullif(sqrt(
        p * (1 - p) * (1 / nullif(treated_listings, 0) + 1 / nullif(control_listings, 0))
    ), 0) AS z,
    coalesce(abs(z) > 1.96, false) AS significant
FROM arms
