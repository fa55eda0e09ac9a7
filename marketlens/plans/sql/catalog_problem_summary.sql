WITH flags AS (
    SELECT listing_id,
        row_number() OVER (
            PARTITION BY lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
            ORDER BY created_at, listing_id
        ) > 1 AS duplicate,
        coalesce(status = 'inactive', false) AS inactive,
        coalesce(status = 'active' AND view_count <= 0, false) AS no_views,
        listing_id IN (
            SELECT listing_id FROM listing_moderation_logs WHERE resolved IS NOT TRUE
        ) AS open_complaint,
        coalesce(status = 'active', false)
            AND listing_id NOT IN (SELECT listing_id FROM view_bookings)
            AND created_at < (SELECT max(created_at) FROM listings) - INTERVAL 14 DAY AS stale
    FROM listings
), counts (problem, affected) AS (
    SELECT 'duplicate', count(*) FROM flags WHERE duplicate
    UNION ALL SELECT 'inactive', count(*) FROM flags WHERE inactive
    UNION ALL SELECT 'no_views', count(*) FROM flags WHERE no_views
    UNION ALL SELECT 'open_complaint', count(*) FROM flags WHERE open_complaint
    UNION ALL SELECT 'stale', count(*) FROM flags WHERE stale
    UNION ALL SELECT 'any', count(*) FROM flags
        WHERE duplicate OR inactive OR no_views OR open_complaint OR stale
)
SELECT problem, affected AS listings,
    100 * affected::DOUBLE / nullif((SELECT count(*) FROM flags), 0) AS share_pct
FROM counts
