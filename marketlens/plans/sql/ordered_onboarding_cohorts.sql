WITH profiled AS (
    SELECT *, (
        SELECT min(event_ts) FROM clickstream_events e
        WHERE e.user_id = u.user_id AND event_type = 'pet_profile_created'
            AND event_ts >= registered_at
    ) AS profile_at
    FROM users u
), journeys AS (
    SELECT *, EXISTS (
        SELECT 1 FROM clickstream_events e
        WHERE e.user_id = p.user_id AND event_type = 'partner_discount_used'
            AND event_ts >= profile_at
    ) AS discounted
    FROM profiled p
)
SELECT country, date_trunc('week', registered_at)::DATE AS cohort_week, count(*) AS users,
    count(profile_at) AS profile_users, count(*) FILTER (discounted) AS discount_users,
    median((epoch_us(profile_at) - epoch_us(registered_at)) / 1e6 / 3600) AS median_hours_to_profile
FROM journeys
GROUP BY 1, 2
