WITH people AS (
    SELECT
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'user_registered') AS registered
    FROM users u
)
SELECT count(*) AS users, count(*) FILTER (registered) AS registered_users,
    count(*) FILTER (NOT registered) AS missing_users, missing_users = 0 AS complete
FROM people
