WITH waiting AS (
    SELECT listing_id, seller_id, count(DISTINCT log_id) AS open_complaints,
        CASE WHEN bool_or(flag_reason = 'SCAM_RISK') THEN 1 ELSE 2 END AS priority,
        min(flagged_at) AS oldest_flagged_at
    FROM listings JOIN listing_moderation_logs USING (listing_id)
    WHERE resolved IS NOT TRUE
    GROUP BY listing_id, seller_id
)
SELECT *,
    row_number() OVER (ORDER BY priority, oldest_flagged_at NULLS LAST, listing_id)
        AS queue_position
FROM waiting
