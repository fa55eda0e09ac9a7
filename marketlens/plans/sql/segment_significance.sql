WITH cells AS (
    SELECT city_id, category_id, count(*) AS n, count(*) FILTER (
        listing_id IN (SELECT listing_id FROM view_bookings JOIN deals USING (booking_id))
    ) AS sold
    FROM listings
    GROUP BY city_id, category_id
), compared AS (
    SELECT *, nullif(sum(n) OVER () - n, 0) AS m, sum(sold) OVER () - sold AS rest_sold,
        sum(sold) OVER () / sum(n) OVER () AS p
    FROM cells
)
SELECT city_id, category_id, n AS listings, sold AS sold_listings, sold / n AS rate,
    rest_sold / m AS rest_rate,
    (rate - rest_rate) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / m)), 0) AS z,
    coalesce(abs(z) > 1.96, false) AS significant
FROM compared
