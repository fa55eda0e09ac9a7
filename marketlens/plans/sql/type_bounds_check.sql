WITH counts (table_name, column_name, checked_values, violations, longest) AS (
    SELECT 'cities', 'city_name', count(city_name),
        count(*) FILTER (length(city_name) > 50),
        max(length(city_name)) FROM cities
    UNION ALL
    SELECT 'cities', 'country', count(country),
        count(*) FILTER (length(country) > 10),
        max(length(country)) FROM cities
    UNION ALL
    SELECT 'categories', 'category_name', count(category_name),
        count(*) FILTER (length(category_name) > 100),
        max(length(category_name)) FROM categories
    UNION ALL
    SELECT 'users', 'country', count(country),
        count(*) FILTER (length(country) > 10),
        max(length(country)) FROM users
    UNION ALL
    SELECT 'users', 'email', count(email),
        count(*) FILTER (length(email) > 100),
        max(length(email)) FROM users
    UNION ALL
    SELECT 'user_profiles', 'pet_type', count(pet_type),
        count(*) FILTER (length(pet_type) > 50),
        max(length(pet_type)) FROM user_profiles
    UNION ALL
    SELECT 'user_profiles', 'pet_name', count(pet_name),
        count(*) FILTER (length(pet_name) > 50),
        max(length(pet_name)) FROM user_profiles
    UNION ALL
    SELECT 'listings', 'title', count(title),
        count(*) FILTER (length(title) > 200),
        max(length(title)) FROM listings
    UNION ALL
    SELECT 'listings', 'description', count(description),
        count(*) FILTER (length(description) > 1000),
        max(length(description)) FROM listings
    UNION ALL
    SELECT 'listings', 'status', count(status),
        count(*) FILTER (length(status) > 20),
        max(length(status)) FROM listings
    UNION ALL
    SELECT 'listing_promotions', 'promo_type', count(promo_type),
        count(*) FILTER (length(promo_type) > 50),
        max(length(promo_type)) FROM listing_promotions
    UNION ALL
    SELECT 'view_bookings', 'status', count(status),
        count(*) FILTER (length(status) > 20),
        max(length(status)) FROM view_bookings
    UNION ALL
    SELECT 'partner_discounts', 'partner_name', count(partner_name),
        count(*) FILTER (length(partner_name) > 100),
        max(length(partner_name)) FROM partner_discounts
    UNION ALL
    SELECT 'partner_discounts', 'discount_code', count(discount_code),
        count(*) FILTER (length(discount_code) > 50),
        max(length(discount_code)) FROM partner_discounts
    UNION ALL
    SELECT 'clickstream_events', 'event_type', count(event_type),
        count(*) FILTER (length(event_type) > 50),
        max(length(event_type)) FROM clickstream_events
    UNION ALL
    SELECT 'listing_moderation_logs', 'flag_reason', count(flag_reason),
        count(*) FILTER (length(flag_reason) > 50),
        max(length(flag_reason)) FROM listing_moderation_logs
    UNION ALL
    SELECT 'listing_imports', 'title', count(title),
        count(*) FILTER (length(title) > 200),
        max(length(title)) FROM listing_imports
    UNION ALL
    SELECT 'listing_imports', 'description', count(description),
        count(*) FILTER (length(description) > 1000),
        max(length(description)) FROM listing_imports
    UNION ALL
    SELECT 'listing_imports', 'status', count(status),
        count(*) FILTER (length(status) > 20),
        max(length(status)) FROM listing_imports
    UNION ALL
    SELECT 'listing_imports', 'price', count(price),
        count(*) FILTER (NOT regexp_full_match(trim(price, ' '), '-?[0-9]{1,8}([.][0-9]{1,2})?')),
        max(length(price)) FROM listing_imports
)
SELECT table_name, column_name, checked_values, violations, longest::INT AS max_length
FROM counts
