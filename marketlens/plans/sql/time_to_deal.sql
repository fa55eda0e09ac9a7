WITH waits AS (
    SELECT city_id, (epoch_us(closed_at) - epoch_us(created_at)) / 1e6 / 86400 AS wait
    FROM deals JOIN view_bookings USING (booking_id) JOIN listings USING (listing_id)
    WHERE closed_at IS NOT NULL
)
SELECT city_id, count(*) AS deals, min(wait) AS min_days, median(wait) AS median_days,
    max(wait) AS max_days
FROM waits
GROUP BY ROLLUP (city_id)
