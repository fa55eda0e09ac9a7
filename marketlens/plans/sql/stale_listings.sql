SELECT listing_id, seller_id, created_at,
    ((SELECT epoch_us(max(created_at)) FROM listings) - epoch_us(created_at)) / 1e6 / 86400
        AS age_days
FROM listings
WHERE status = 'active'
    AND created_at < (SELECT max(created_at) FROM listings) - INTERVAL 14 DAY
    AND listing_id NOT IN (SELECT listing_id FROM view_bookings)
