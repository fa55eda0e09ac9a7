WITH sizes (table_name, load_order, n) AS (
    SELECT 'cities', 1, count(DISTINCT t) FROM cities t
    UNION ALL
    SELECT 'categories', 2, count(DISTINCT t) FROM categories t
    UNION ALL
    SELECT 'users', 3, count(DISTINCT t) FROM users t
    UNION ALL
    SELECT 'user_profiles', 4, count(DISTINCT t) FROM user_profiles t
    UNION ALL
    SELECT 'listings', 5, count(DISTINCT t) FROM listings t
    UNION ALL
    SELECT 'listing_promotions', 6, count(DISTINCT t) FROM listing_promotions t
    UNION ALL
    SELECT 'view_bookings', 7, count(DISTINCT t) FROM view_bookings t
    UNION ALL
    SELECT 'deals', 8, count(DISTINCT t) FROM deals t
    UNION ALL
    SELECT 'partner_discounts', 9, count(DISTINCT t) FROM partner_discounts t
    UNION ALL
    SELECT 'clickstream_events', 10, count(DISTINCT t) FROM clickstream_events t
    UNION ALL
    SELECT 'listing_moderation_logs', 11, count(DISTINCT t) FROM listing_moderation_logs t
)
SELECT table_name, load_order, CASE WHEN load_order < 5 THEN 1 ELSE 2 END AS loaded_in_run,
    CASE WHEN load_order < 5 THEN n ELSE 0 END AS rows_after_stop,
    n AS rows_after_resume, n AS rows_after_repeat
FROM sizes
