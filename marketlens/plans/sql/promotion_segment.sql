WITH measured AS (
    SELECT view_count,
        listing_id IN (
            SELECT listing_id FROM listing_promotions WHERE amount_paid IS NOT NULL
        ) AS paid,
        (SELECT count(*) FROM view_bookings b WHERE b.listing_id = l.listing_id) AS booked,
        (SELECT count(*) FROM view_bookings b JOIN deals USING (booking_id)
            WHERE b.listing_id = l.listing_id) AS sold
    FROM listings l
)
SELECT CASE WHEN paid THEN 'paid' ELSE 'unpaid' END AS segment, count(*) AS listings,
    avg(view_count) AS mean_views, sum(booked)::BIGINT AS bookings, sum(sold)::BIGINT AS deals,
    100 * avg(booked) AS booking_pct, 100 * avg(sold) AS liquidity_pct
FROM measured
GROUP BY paid
