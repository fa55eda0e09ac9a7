WITH submissions AS (
    SELECT DISTINCT import_id, sent_at, listing_id,
        lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' ')) AS title_key
    FROM listing_imports ANTI JOIN listings USING (listing_id)
    WHERE title IS NOT NULL AND listing_id IS NOT NULL
), originals AS (
    SELECT lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' ')) AS title_key,
        first(listing_id ORDER BY created_at, listing_id) AS catalog_id
    FROM listings
    GROUP BY 1
), compared AS (
    SELECT *, first_value(listing_id) OVER (
        PARTITION BY title_key ORDER BY sent_at, import_id
    ) AS first_id
    FROM submissions LEFT JOIN originals USING (title_key)
)
SELECT import_id, listing_id,
    CASE WHEN catalog_id IS NOT NULL THEN 'catalog_copy'
        WHEN first_id = listing_id THEN 'accepted'
        ELSE 'import_copy' END AS verdict,
    coalesce(catalog_id, first_id) AS original_id
FROM compared
