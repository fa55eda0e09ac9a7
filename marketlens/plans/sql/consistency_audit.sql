WITH logged AS (
    SELECT DISTINCT * FROM clickstream_events
), owners AS (
    SELECT user_id FROM user_profiles WHERE has_pet_profile
), journeys AS (
    SELECT user_id, country,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'user_registered') AS registered,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'pet_profile_created') AS profile,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'partner_discount_used') AS discount
    FROM users u
)
SELECT 1 AS check_no, 'user_without_registration_event' AS check_name, count(*) AS violations
FROM journeys WHERE NOT registered
UNION ALL SELECT 2, 'event_without_user', count(*)
FROM logged ANTI JOIN users USING (user_id)
UNION ALL SELECT 3, 'user_registered_repeatedly', count(*)
FROM users WHERE user_id IN (
    SELECT user_id FROM logged WHERE event_type = 'user_registered'
    GROUP BY user_id HAVING count(*) > 1
)
UNION ALL SELECT 4, 'deal_on_cancelled_booking', count(*)
FROM deals JOIN view_bookings USING (booking_id) WHERE status = 'cancelled'
UNION ALL SELECT 5, 'booked_listing_without_views', count(*)
FROM listings SEMI JOIN view_bookings USING (listing_id) WHERE view_count = 0
UNION ALL SELECT 6, 'deal_before_listing', count(*)
FROM deals JOIN view_bookings USING (booking_id) JOIN listings USING (listing_id)
WHERE closed_at < created_at
UNION ALL SELECT 7, 'deal_before_booking', count(*)
FROM deals JOIN view_bookings USING (booking_id) WHERE closed_at < booked_at
UNION ALL SELECT 8, 'booking_before_listing', count(*)
FROM view_bookings JOIN listings USING (listing_id) WHERE booked_at < created_at
UNION ALL SELECT 9, 'event_before_registration', count(*)
FROM logged JOIN users USING (user_id) WHERE event_ts < registered_at
UNION ALL SELECT 10, 'profile_disagrees_with_events', count(*)
FROM journeys WHERE profile <> (user_id IN (SELECT user_id FROM owners))
UNION ALL SELECT 11, 'discount_disagrees_with_events', count(*)
FROM journeys WHERE discount <> (user_id IN (SELECT user_id FROM partner_discounts))
UNION ALL SELECT 12, 'discount_without_pet_profile', count(*)
FROM partner_discounts ANTI JOIN owners USING (user_id)
UNION ALL SELECT 13, 'orphan_booking_or_deal',
    (SELECT count(*) FROM view_bookings ANTI JOIN listings USING (listing_id))
    + (SELECT count(*) FROM deals ANTI JOIN view_bookings USING (booking_id))
