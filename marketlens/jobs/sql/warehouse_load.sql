WITH judged_cities AS (
    SELECT 'cities' AS table_name, city_id AS id, n, CASE
        WHEN city_id IS NULL OR city_name IS NULL OR country IS NULL THEN 'null'
        WHEN length(city_name) > 50 OR length(country) > 10 THEN 'length'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM cities GROUP BY ALL)
), judged_categories AS (
    SELECT 'categories' AS table_name, category_id AS id, n, CASE
        WHEN category_id IS NULL OR category_name IS NULL THEN 'null'
        WHEN length(category_name) > 100 THEN 'length'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM categories GROUP BY ALL)
), judged_users AS (
    SELECT 'users' AS table_name, user_id AS id, n, CASE
        WHEN user_id IS NULL OR registered_at IS NULL OR country IS NULL OR city_id IS NULL THEN
            'null'
        WHEN length(country) > 10 OR length(email) > 100 THEN 'length'
        WHEN city_id NOT IN (SELECT id FROM judged_cities WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM users GROUP BY ALL)
), judged_user_profiles AS (
    SELECT 'user_profiles' AS table_name, profile_id AS id, n, CASE
        WHEN profile_id IS NULL OR user_id IS NULL THEN 'null'
        WHEN length(pet_type) > 50 OR length(pet_name) > 50 THEN 'length'
        WHEN user_id NOT IN (SELECT id FROM judged_users WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM user_profiles GROUP BY ALL)
), judged_listings AS (
    SELECT 'listings' AS table_name, listing_id AS id, n, CASE
        WHEN listing_id IS NULL OR seller_id IS NULL OR category_id IS NULL OR city_id IS NULL OR
            title IS NULL OR created_at IS NULL THEN 'null'
        WHEN length(title) > 200 OR length(description) > 1000 OR length(status) > 20 THEN 'length'
        WHEN seller_id NOT IN (SELECT id FROM judged_users WHERE verdict = 'ok')
            THEN 'orphan'
        WHEN category_id NOT IN (SELECT id FROM judged_categories WHERE verdict = 'ok')
            THEN 'orphan'
        WHEN city_id NOT IN (SELECT id FROM judged_cities WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM listings GROUP BY ALL)
), judged_listing_promotions AS (
    SELECT 'listing_promotions' AS table_name, promo_id AS id, n, CASE
        WHEN promo_id IS NULL OR listing_id IS NULL THEN 'null'
        WHEN length(promo_type) > 50 THEN 'length'
        WHEN listing_id NOT IN (SELECT id FROM judged_listings WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM listing_promotions GROUP BY ALL)
), judged_view_bookings AS (
    SELECT 'view_bookings' AS table_name, booking_id AS id, n, CASE
        WHEN booking_id IS NULL OR listing_id IS NULL OR buyer_id IS NULL THEN 'null'
        WHEN length(status) > 20 THEN 'length'
        WHEN listing_id NOT IN (SELECT id FROM judged_listings WHERE verdict = 'ok')
            THEN 'orphan'
        WHEN buyer_id NOT IN (SELECT id FROM judged_users WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM view_bookings GROUP BY ALL)
), judged_deals AS (
    SELECT 'deals' AS table_name, deal_id AS id, n, CASE
        WHEN deal_id IS NULL OR booking_id IS NULL THEN 'null'
        WHEN booking_id NOT IN (SELECT id FROM judged_view_bookings WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM deals GROUP BY ALL)
), judged_partner_discounts AS (
    SELECT 'partner_discounts' AS table_name, discount_id AS id, n, CASE
        WHEN discount_id IS NULL OR user_id IS NULL THEN 'null'
        WHEN length(partner_name) > 100 OR length(discount_code) > 50 THEN 'length'
        WHEN user_id NOT IN (SELECT id FROM judged_users WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM partner_discounts GROUP BY ALL)
), judged_clickstream_events AS (
    SELECT 'clickstream_events' AS table_name, event_id AS id, n, CASE
        WHEN event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR event_ts IS NULL THEN
            'null'
        WHEN length(event_type) > 50 THEN 'length'
        WHEN user_id NOT IN (SELECT id FROM judged_users WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM clickstream_events GROUP BY ALL)
), judged_listing_moderation_logs AS (
    SELECT 'listing_moderation_logs' AS table_name, log_id AS id, n, CASE
        WHEN log_id IS NULL OR listing_id IS NULL THEN 'null'
        WHEN length(flag_reason) > 50 THEN 'length'
        WHEN listing_id NOT IN (SELECT id FROM judged_listings WHERE verdict = 'ok')
            THEN 'orphan'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) AS n FROM listing_moderation_logs GROUP BY ALL)
), judged AS (
    FROM judged_cities
    UNION ALL FROM judged_categories
    UNION ALL FROM judged_users
    UNION ALL FROM judged_user_profiles
    UNION ALL FROM judged_listings
    UNION ALL FROM judged_listing_promotions
    UNION ALL FROM judged_view_bookings
    UNION ALL FROM judged_deals
    UNION ALL FROM judged_partner_discounts
    UNION ALL FROM judged_clickstream_events
    UNION ALL FROM judged_listing_moderation_logs
), loaded (table_name) AS (
    VALUES ('cities'), ('categories'), ('users'), ('user_profiles'), ('listings'),
        ('listing_promotions'), ('view_bookings'), ('deals'), ('partner_discounts'),
        ('clickstream_events'), ('listing_moderation_logs')
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS rows_read,
    coalesce(sum(n - 1), 0)::BIGINT AS rows_repeated,
    count(*) FILTER (verdict = 'null') AS rejected_null,
    count(*) FILTER (verdict = 'length') AS rejected_length,
    count(*) FILTER (verdict = 'orphan') AS rejected_orphan,
    count(*) FILTER (verdict = 'ok') AS rows_loaded
FROM loaded LEFT JOIN judged USING (table_name)
GROUP BY table_name
