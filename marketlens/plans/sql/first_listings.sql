SELECT listing_id, (row_number() OVER (ORDER BY listing_id))::INT AS position, seller_id,
    created_at, created_at + INTERVAL 2 HOUR AS offer_at
FROM listings
ORDER BY listing_id
LIMIT 400
