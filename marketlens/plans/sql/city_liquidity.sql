WITH residents AS (
    SELECT city_id, count(*) AS people FROM users GROUP BY city_id
), supply AS (
    SELECT city_id, count(*) AS offers,
        count(*) FILTER (status = 'inactive' OR (status = 'active' AND view_count <= 0)) AS dead
    FROM listings
    GROUP BY city_id
), sales AS (
    SELECT city_id, count(*) AS sold,
        median((epoch_us(closed_at) - epoch_us(created_at)) / 1e6 / 86400) AS median_days_to_deal
    FROM deals JOIN view_bookings USING (booking_id) JOIN listings USING (listing_id)
    GROUP BY city_id
)
SELECT city_id, city_name, country, coalesce(people, 0) AS users, coalesce(offers, 0) AS listings,
    100 * dead / offers AS dead_pct, coalesce(sold, 0) AS deals,
    100 * coalesce(sold, 0) / offers AS liquidity_pct, median_days_to_deal
FROM cities
LEFT JOIN residents USING (city_id)
LEFT JOIN supply USING (city_id)
LEFT JOIN sales USING (city_id)
