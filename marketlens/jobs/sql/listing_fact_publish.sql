WITH trade AS (
    SELECT listing_id, count(DISTINCT booking_id) AS booked,
        count(DISTINCT booking_id) FILTER (status = 'confirmed') AS confirmed,
        count(deal_id) AS sold, sum(deal_amount) AS turnover,
        min(booked_at) AS first_booked_at, min(closed_at) AS first_closed_at
    FROM view_bookings LEFT JOIN deals USING (booking_id)
    GROUP BY listing_id
)
SELECT l.listing_id, seller_id, u.country, city_name, category_name,
    coalesce(booked, 0) AS bookings, coalesce(confirmed, 0) AS confirmed_bookings,
    coalesce(sold, 0) AS deals, coalesce(turnover, 0)::DECIMAL(20, 2) AS gmv,
    (SELECT coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) FROM listing_promotions p
        WHERE p.listing_id = l.listing_id) AS promotion_spend,
    (SELECT count(DISTINCT log_id) FROM listing_moderation_logs m
        WHERE m.listing_id = l.listing_id) AS complaints,
    first_booked_at, first_closed_at
FROM listings l
LEFT JOIN users u ON u.user_id = l.seller_id
LEFT JOIN cities c ON c.city_id = l.city_id
LEFT JOIN categories USING (category_id)
LEFT JOIN trade USING (listing_id)
