WITH journeys AS (
    SELECT user_id, country,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'user_registered') AS registered,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'pet_profile_created') AS profile,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'partner_discount_used') AS discount
    FROM users u
), steps (funnel, step_no, reached) AS (
    SELECT 'onboarding', 1, count(*) FROM journeys WHERE registered
    UNION ALL SELECT 'onboarding', 2, count(*) FROM journeys WHERE profile
    UNION ALL SELECT 'onboarding', 3, count(*) FROM journeys WHERE discount
    UNION ALL SELECT 'demand', 1, count(*) FROM listings
    UNION ALL SELECT 'demand', 2, count(*) FROM listings WHERE status = 'active'
    UNION ALL SELECT 'demand', 3, count(*) FROM listings WHERE status = 'active' AND view_count > 0
    UNION ALL SELECT 'demand', 4, count(*) FROM view_bookings
    UNION ALL SELECT 'demand', 5, count(*) FROM view_bookings WHERE status = 'confirmed'
    UNION ALL SELECT 'demand', 6, count(*) FROM deals
), moves AS (
    SELECT *, lag(reached) OVER (PARTITION BY funnel ORDER BY step_no) AS entered FROM steps
)
SELECT funnel, step_no, entered, reached, entered - reached AS lost,
    100 * (entered - reached)::DOUBLE / nullif(entered, 0) AS lost_pct,
    rank() OVER (PARTITION BY funnel ORDER BY entered - reached DESC) = 1 AS is_worst
FROM moves
WHERE step_no > 1
