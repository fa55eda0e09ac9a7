SELECT 'tracking' AS section, 'events' AS metric, count(DISTINCT event_id) AS value
FROM clickstream_events
UNION ALL SELECT 'tracking', 'event_types', count(DISTINCT event_type)
FROM clickstream_events
UNION ALL SELECT 'tracking', 'unregistered_users', count(*)
FROM users u
ANTI JOIN clickstream_events e ON e.user_id = u.user_id AND event_type = 'user_registered'
UNION ALL SELECT 'catalog', 'listings', count(*)
FROM listings
UNION ALL SELECT 'catalog', 'inactive_listings', count(*)
FROM listings WHERE status = 'inactive'
UNION ALL SELECT 'catalog', 'copies',
    count(*) - count(DISTINCT lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' ')))
FROM listings
UNION ALL SELECT 'catalog', 'open_complaint_listings', count(*)
FROM listings
WHERE listing_id IN (SELECT listing_id FROM listing_moderation_logs WHERE resolved IS NOT TRUE)
UNION ALL SELECT 'cities', 'cities_with_listings', count(*)
FROM cities WHERE city_id IN (SELECT city_id FROM listings)
UNION ALL SELECT 'cities', 'cities_with_deals', count(*)
FROM cities WHERE city_id IN (
    SELECT city_id FROM deals JOIN view_bookings USING (booking_id) JOIN listings USING (listing_id)
)
