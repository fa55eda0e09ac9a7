SELECT listing_id,
    first_value(listing_id) OVER (
        PARTITION BY lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' '))
        ORDER BY created_at, listing_id
    ) AS original_id,
    original_id <> listing_id AS is_copy
FROM listings
