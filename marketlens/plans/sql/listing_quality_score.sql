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
)
SELECT *, 100 - 40 * duplicate::INT - 25 * inactive::INT - 20 * no_views::INT
    - 20 * open_complaint::INT - 15 * stale::INT AS score
FROM flags
