WITH bucketed AS (
    SELECT floor(view_count / 30)::BIGINT * 30 AS bucket_start,
        listing_id IN (SELECT listing_id FROM view_bookings) AS booked
    FROM listings
    WHERE status = 'active' AND view_count IS NOT NULL
)
SELECT bucket_start, bucket_start + 29 AS bucket_end, count(*) AS listings,
    count(*) FILTER (booked) AS booked_listings, 100 * avg(booked::INT) AS booking_pct
FROM bucketed
GROUP BY bucket_start
