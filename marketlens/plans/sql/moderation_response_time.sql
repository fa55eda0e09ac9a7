WITH clock AS (
    SELECT max(moment) AS now
    FROM (
        SELECT flagged_at AS moment FROM listing_moderation_logs
        UNION ALL SELECT resolved_at FROM moderation_resolutions
    )
), timed AS (
    SELECT flag_reason, NOT coalesce(resolved, false) AS is_open,
        CASE WHEN resolved THEN (
            SELECT epoch_us(min(resolved_at)) FROM moderation_resolutions AS closings
            WHERE closings.log_id = logs.log_id AND resolved_at >= flagged_at
        ) - epoch_us(flagged_at) END / 3600e6 AS wait,
        CASE WHEN NOT coalesce(resolved, false)
            THEN (SELECT epoch_us(now) FROM clock) - epoch_us(flagged_at) END / 3600e6 AS age
    FROM (SELECT DISTINCT * FROM listing_moderation_logs) AS logs
)
SELECT flag_reason, count(*) AS complaints, count(*) FILTER (is_open) AS open_complaints,
    count(*) FILTER (NOT is_open AND wait IS NULL) AS untimed_complaints,
    count(wait) AS timed_complaints, quantile_cont(wait, 0.5) AS median_wait_hours,
    quantile_cont(wait, 0.9) AS p90_wait_hours,
    100 * count(*) FILTER (wait <= 24) / count(*) AS within_24h_pct,
    quantile_cont(age, 0.5) AS median_open_hours
FROM timed
GROUP BY flag_reason
