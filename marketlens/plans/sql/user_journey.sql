WITH journeys AS (
    SELECT user_id, country,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'user_registered') AS registered,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'pet_profile_created') AS profile,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'partner_discount_used') AS discount
    FROM users u
)
SELECT user_id, country, registered::INT AS user_registered, profile::INT AS pet_profile_created,
    discount::INT AS partner_discount_used
FROM journeys
