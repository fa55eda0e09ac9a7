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
SELECT 'worst' AS side,
    (row_number() OVER (ORDER BY liquidity_pct, city_id, category_id))::INT AS position, *
FROM cells
QUALIFY position <= 3
UNION ALL
SELECT 'best' AS side,
    (row_number() OVER (ORDER BY liquidity_pct DESC, city_id, category_id))::INT AS position, *
FROM cells
QUALIFY position <= 2
