WITH people AS (
    SELECT country,
        EXISTS (SELECT 1 FROM clickstream_events e
            WHERE e.user_id = u.user_id AND event_type = 'pet_profile_created') AS converted
    FROM users u
), counts AS (
    SELECT count(*) FILTER (country = 'UA') AS users_ua,
        count(*) FILTER (country = 'PL') AS users_pl,
        count(*) FILTER (country = 'UA' AND converted) AS converted_ua,
        count(*) FILTER (country = 'PL' AND converted) AS converted_pl,
        avg(converted::INT) FILTER (country = 'UA') AS rate_ua,
        avg(converted::INT) FILTER (country = 'PL') AS rate_pl,
        avg(converted::INT) FILTER (country IN ('UA', 'PL')) AS p
    FROM people
)
SELECT * EXCLUDE (p),
    sqrt(p * (1 - p) * (1 / nullif(users_ua, 0) + 1 / nullif(users_pl, 0))) AS standard_error,
    (rate_ua - rate_pl) / nullif(standard_error, 0) AS z,
    coalesce(abs(z) > 1.96, false) AS significant
FROM counts
