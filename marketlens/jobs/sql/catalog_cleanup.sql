WITH live AS (
    SELECT listing_id, first_value(listing_id) OVER (
        PARTITION BY lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
        ORDER BY created_at, listing_id
    ) AS first_id
    FROM listings
    WHERE status IS DISTINCT FROM 'inactive'
)
SELECT listing_id,
    CASE WHEN status = 'inactive' THEN 'remove'
        WHEN first_id <> listing_id THEN 'drop_copy'
        WHEN status = 'active' AND listing_id NOT IN (SELECT listing_id FROM view_bookings)
            AND created_at < (SELECT max(created_at) FROM listings) - INTERVAL 14 DAY THEN 'archive'
        ELSE 'keep' END AS action,
    nullif(first_id, listing_id) AS original_id
FROM listings LEFT JOIN live USING (listing_id)
