SELECT event_type, (row_number() OVER (ORDER BY event_type))::INT AS position
FROM (SELECT DISTINCT event_type FROM clickstream_events WHERE event_type IS NOT NULL)
