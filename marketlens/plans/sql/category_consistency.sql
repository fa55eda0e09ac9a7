WITH cells AS (
    SELECT city_id, category_id, count(*) AS n, count(*) FILTER (
        listing_id IN (SELECT listing_id FROM view_bookings JOIN deals USING (booking_id))
    ) AS sold
    FROM listings
    GROUP BY city_id, category_id
), towns AS (
    SELECT city_id, sum(n) AS city_n, sum(sold) / sum(n) AS p
    FROM cells
    GROUP BY city_id
    HAVING count(*) > 1
)
SELECT category_id, count(*) AS cities, count(*) FILTER (sold / n > p) AS cities_ahead,
    sum(sold)::BIGINT AS sold_listings, sum(n * p) AS expected_sold,
    sum(sold) / nullif(sum(n * p), 0) AS lift,
    (sum(sold) - sum(n * p))
        / nullif(sqrt(sum(n * p * (1 - p) * (city_n - n) / (city_n - 1))), 0) AS z,
    coalesce(abs(z) > 1.96, false) AS significant
FROM cells JOIN towns USING (city_id)
GROUP BY category_id
