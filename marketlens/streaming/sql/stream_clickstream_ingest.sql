SELECT event_ts::DATE AS event_date, event_type, count(DISTINCT event_id) AS events,
    count(DISTINCT user_id) AS users, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM clickstream_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND length(event_type) <= 50
GROUP BY 1, 2
