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
SELECT country, 1 AS step_no, 'user_registered' AS step, count(*) FILTER (registered) AS users
FROM journeys GROUP BY country
UNION ALL
SELECT country, 2, 'pet_profile_created', count(*) FILTER (profile)
FROM journeys GROUP BY country
UNION ALL
SELECT country, 3, 'partner_discount_used', count(*) FILTER (discount)
FROM journeys GROUP BY country
