WITH counts (table_name, column_name, row_count, filled) AS (
    SELECT 'cities',
        unnest(['city_id', 'city_name', 'country']),
        count(*),
        unnest([count(city_id), count(city_name), count(country)])
    FROM cities
    UNION ALL
    SELECT 'categories',
        unnest(['category_id', 'category_name']),
        count(*),
        unnest([count(category_id), count(category_name)])
    FROM categories
    UNION ALL
    SELECT 'users',
        unnest(['user_id', 'registered_at', 'country', 'city_id']),
        count(*),
        unnest([count(user_id), count(registered_at), count(country), count(city_id)])
    FROM users
    UNION ALL
    SELECT 'user_profiles',
        unnest(['profile_id', 'user_id']),
        count(*),
        unnest([count(profile_id), count(user_id)])
    FROM user_profiles
    UNION ALL
    SELECT 'listings',
        unnest(['listing_id', 'seller_id', 'category_id', 'city_id', 'title', 'created_at']),
        count(*),
        unnest([count(listing_id), count(seller_id), count(category_id), count(city_id),
            count(title), count(created_at)])
    FROM listings
    UNION ALL
    SELECT 'listing_promotions',
        unnest(['promo_id', 'listing_id']),
        count(*),
        unnest([count(promo_id), count(listing_id)])
    FROM listing_promotions
    UNION ALL
    SELECT 'view_bookings',
        unnest(['booking_id', 'listing_id', 'buyer_id']),
        count(*),
        unnest([count(booking_id), count(listing_id), count(buyer_id)])
    FROM view_bookings
    UNION ALL
    SELECT 'deals',
        unnest(['deal_id', 'booking_id']),
        count(*),
        unnest([count(deal_id), count(booking_id)])
    FROM deals
    UNION ALL
    SELECT 'partner_discounts',
        unnest(['discount_id', 'user_id']),
        count(*),
        unnest([count(discount_id), count(user_id)])
    FROM partner_discounts
    UNION ALL
    SELECT 'clickstream_events',
        unnest(['event_id', 'user_id', 'event_type', 'event_ts']),
        count(*),
        unnest([count(event_id), count(user_id), count(event_type), count(event_ts)])
    FROM clickstream_events
    UNION ALL
    SELECT 'listing_moderation_logs',
        unnest(['log_id', 'listing_id']),
        count(*),
        unnest([count(log_id), count(listing_id)])
    FROM listing_moderation_logs
    UNION ALL
    SELECT 'listing_imports',
        unnest(['listing_id', 'seller_id', 'category_id', 'city_id', 'title', 'created_at']),
        count(*),
        unnest([count(listing_id), count(seller_id), count(category_id), count(city_id),
            count(title), count(created_at)])
    FROM listing_imports
)
SELECT table_name, column_name, row_count, row_count - filled AS null_rows,
    row_count = filled AS passed
FROM counts
