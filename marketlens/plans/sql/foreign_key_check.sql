WITH counts (table_name, column_name, parent_table, checked_rows, orphan_rows, orphan_keys) AS (
    SELECT 'users', 'city_id', 'cities',
        (SELECT count(city_id) FROM users),
        count(c.city_id), count(DISTINCT c.city_id)
    FROM users c ANTI JOIN cities p ON p.city_id = c.city_id
    UNION ALL
    SELECT 'user_profiles', 'user_id', 'users',
        (SELECT count(user_id) FROM user_profiles),
        count(c.user_id), count(DISTINCT c.user_id)
    FROM user_profiles c ANTI JOIN users p ON p.user_id = c.user_id
    UNION ALL
    SELECT 'listings', 'seller_id', 'users',
        (SELECT count(seller_id) FROM listings),
        count(c.seller_id), count(DISTINCT c.seller_id)
    FROM listings c ANTI JOIN users p ON p.user_id = c.seller_id
    UNION ALL
    SELECT 'listings', 'category_id', 'categories',
        (SELECT count(category_id) FROM listings),
        count(c.category_id), count(DISTINCT c.category_id)
    FROM listings c ANTI JOIN categories p ON p.category_id = c.category_id
    UNION ALL
    SELECT 'listings', 'city_id', 'cities',
        (SELECT count(city_id) FROM listings),
        count(c.city_id), count(DISTINCT c.city_id)
    FROM listings c ANTI JOIN cities p ON p.city_id = c.city_id
    UNION ALL
    SELECT 'listing_promotions', 'listing_id', 'listings',
        (SELECT count(listing_id) FROM listing_promotions),
        count(c.listing_id), count(DISTINCT c.listing_id)
    FROM listing_promotions c ANTI JOIN listings p ON p.listing_id = c.listing_id
    UNION ALL
    SELECT 'view_bookings', 'listing_id', 'listings',
        (SELECT count(listing_id) FROM view_bookings),
        count(c.listing_id), count(DISTINCT c.listing_id)
    FROM view_bookings c ANTI JOIN listings p ON p.listing_id = c.listing_id
    UNION ALL
    SELECT 'view_bookings', 'buyer_id', 'users',
        (SELECT count(buyer_id) FROM view_bookings),
        count(c.buyer_id), count(DISTINCT c.buyer_id)
    FROM view_bookings c ANTI JOIN users p ON p.user_id = c.buyer_id
    UNION ALL
    SELECT 'deals', 'booking_id', 'view_bookings',
        (SELECT count(booking_id) FROM deals),
        count(c.booking_id), count(DISTINCT c.booking_id)
    FROM deals c ANTI JOIN view_bookings p ON p.booking_id = c.booking_id
    UNION ALL
    SELECT 'partner_discounts', 'user_id', 'users',
        (SELECT count(user_id) FROM partner_discounts),
        count(c.user_id), count(DISTINCT c.user_id)
    FROM partner_discounts c ANTI JOIN users p ON p.user_id = c.user_id
    UNION ALL
    SELECT 'clickstream_events', 'user_id', 'users',
        (SELECT count(user_id) FROM clickstream_events),
        count(c.user_id), count(DISTINCT c.user_id)
    FROM clickstream_events c ANTI JOIN users p ON p.user_id = c.user_id
    UNION ALL
    SELECT 'listing_moderation_logs', 'listing_id', 'listings',
        (SELECT count(listing_id) FROM listing_moderation_logs),
        count(c.listing_id), count(DISTINCT c.listing_id)
    FROM listing_moderation_logs c ANTI JOIN listings p ON p.listing_id = c.listing_id
)
SELECT * FROM counts
