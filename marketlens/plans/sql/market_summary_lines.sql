WITH counts AS (
    SELECT country, count(*) AS users, count(*) FILTER (
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'pet_profile_created')
    ) AS profile_users
    FROM users u
    GROUP BY country
), divided AS (
    SELECT *, 10000 * profile_users // users AS whole, 10000 * profile_users % users AS rest
    FROM counts
), rounded AS (
    SELECT *, 2 * rest > users OR (2 * rest = users AND whole % 2 = 1) AS up FROM divided
)
SELECT country, users, profile_users, ((whole + up::INT) * 0.01)::DECIMAL(5, 2) AS profile_pct,
    country || ': ' || profile_users || ' of ' || users || ' users (' || profile_pct || '%)' AS line
FROM rounded
