WITH outcomes AS (
    SELECT listing_id, city_id, category_id,
        (listing_id IN (SELECT listing_id FROM view_bookings))::INT AS booked
    FROM listings
), purchases AS (
    SELECT listing_id, promo_type, sum(amount_paid) AS paid
    FROM listing_promotions
    WHERE amount_paid IS NOT NULL
    GROUP BY ALL
), controls AS (
    SELECT city_id, category_id, avg(booked) AS baseline
    FROM outcomes
    WHERE listing_id NOT IN (SELECT listing_id FROM purchases)
    GROUP BY ALL
)
SELECT promo_type, count(*) AS listings, sum(paid)::DECIMAL(20, 2) AS spend,
    100 * avg(booked) AS booked_pct, 100 * avg(baseline) AS expected_pct,
    avg(booked) / nullif(avg(baseline), 0) AS lift
FROM purchases JOIN outcomes USING (listing_id) JOIN controls USING (city_id, category_id)
GROUP BY promo_type
