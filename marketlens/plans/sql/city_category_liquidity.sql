WITH sold AS (
    SELECT *,
        (SELECT count(*) FROM view_bookings b JOIN deals USING (booking_id)
            WHERE b.listing_id = l.listing_id) AS deals
    FROM listings l
), cells AS (
    SELECT city_id, category_id, count(*) AS listings, sum(deals)::BIGINT AS deals,
        100 * sum(deals)::DOUBLE / count(*) AS liquidity_pct
    FROM sold
    GROUP BY city_id, category_id
)
SELECT city_id, category_id, city_name, category_name, listings, deals, liquidity_pct
FROM cells LEFT JOIN cities USING (city_id) LEFT JOIN categories USING (category_id)
