WITH checked (table_name, key_column) AS (
    VALUES
        ('cities', 'city_id'),
        ('categories', 'category_id'),
        ('users', 'user_id'),
        ('user_profiles', 'profile_id'),
        ('listings', 'listing_id'),
        ('listing_promotions', 'promo_id'),
        ('view_bookings', 'booking_id'),
        ('deals', 'deal_id'),
        ('partner_discounts', 'discount_id'),
        ('clickstream_events', 'event_id'),
        ('listing_moderation_logs', 'log_id'),
        ('listing_imports', 'listing_id')
), keys (table_name, id, n, versions) AS (
    SELECT 'cities', city_id, count(*), count(DISTINCT t)
    FROM cities t GROUP BY city_id
    UNION ALL
    SELECT 'categories', category_id, count(*), count(DISTINCT t)
    FROM categories t GROUP BY category_id
    UNION ALL
    SELECT 'users', user_id, count(*), count(DISTINCT t)
    FROM users t GROUP BY user_id
    UNION ALL
    SELECT 'user_profiles', profile_id, count(*), count(DISTINCT t)
    FROM user_profiles t GROUP BY profile_id
    UNION ALL
    SELECT 'listings', listing_id, count(*), count(DISTINCT t)
    FROM listings t GROUP BY listing_id
    UNION ALL
    SELECT 'listing_promotions', promo_id, count(*), count(DISTINCT t)
    FROM listing_promotions t GROUP BY promo_id
    UNION ALL
    SELECT 'view_bookings', booking_id, count(*), count(DISTINCT t)
    FROM view_bookings t GROUP BY booking_id
    UNION ALL
    SELECT 'deals', deal_id, count(*), count(DISTINCT t)
    FROM deals t GROUP BY deal_id
    UNION ALL
    SELECT 'partner_discounts', discount_id, count(*), count(DISTINCT t)
    FROM partner_discounts t GROUP BY discount_id
    UNION ALL
    SELECT 'clickstream_events', event_id, count(*), count(DISTINCT t)
    FROM clickstream_events t GROUP BY event_id
    UNION ALL
    SELECT 'listing_moderation_logs', log_id, count(*), count(DISTINCT t)
    FROM listing_moderation_logs t GROUP BY log_id
    UNION ALL
    SELECT 'listing_imports', listing_id, count(*), count(DISTINCT t)
    FROM listing_imports t GROUP BY listing_id
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
    count(id) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n) FILTER (id IS NOT NULL), 0)::BIGINT - count(id) AS surplus_rows,
    count(id) FILTER (versions > 1) AS conflicting_keys
FROM checked LEFT JOIN keys USING (table_name)
GROUP BY table_name, key_column
