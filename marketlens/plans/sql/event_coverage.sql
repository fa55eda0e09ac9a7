SELECT event_type, count(DISTINCT event_id) AS records, count(DISTINCT u.user_id) AS users,
    100 * count(DISTINCT u.user_id)::DOUBLE / nullif((SELECT count(*) FROM users), 0)
        AS coverage_pct
FROM clickstream_events e LEFT JOIN users u ON u.user_id = e.user_id
GROUP BY event_type
