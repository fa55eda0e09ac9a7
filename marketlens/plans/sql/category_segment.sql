WITH measured AS (
    SELECT category_id, price,
        (SELECT count(*) FROM view_bookings b WHERE b.listing_id = l.listing_id) AS booked,
        (SELECT count(*) FROM view_bookings b JOIN deals USING (booking_id)
            WHERE b.listing_id = l.listing_id) AS sold
    FROM listings l
)
SELECT category_name, count(*) AS listings, sum(booked)::BIGINT AS bookings,
    sum(sold)::BIGINT AS deals, avg(price)::DOUBLE AS mean_price, 100 * avg(sold) AS deal_pct
FROM measured JOIN categories USING (category_id)
GROUP BY category_name
