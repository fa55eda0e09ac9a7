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
SELECT country, count(*) FILTER (registered) AS registered_users,
    count(*) FILTER (profile) AS profile_users, count(*) FILTER (discount) AS discount_users,
    100 * profile_users::DOUBLE / nullif(registered_users, 0) AS profile_pct,
    100 * discount_users::DOUBLE / nullif(profile_users, 0) AS discount_pct,
    100 * discount_users::DOUBLE / nullif(registered_users, 0) AS end_to_end_pct
FROM journeys
GROUP BY country
