SELECT flag_reason, count(*) AS complaints, count(*) FILTER (resolved IS NOT TRUE) AS unresolved,
    100 * unresolved / complaints AS unresolved_pct
FROM (SELECT DISTINCT * FROM listing_moderation_logs)
GROUP BY flag_reason
