WITH typed AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]{1,8}([.][0-9]{1,2})?')
            THEN try_cast(trim(price, ' ') AS DECIMAL(10, 2)) END AS amount,
        CASE WHEN regexp_full_match(trim(created_at, ' '), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND trim(created_at, ' ') NOT LIKE '0000%'
            THEN try_strptime(trim(created_at, ' '), '%Y-%m-%d %H:%M:%S') END AS created
    FROM listing_imports
), winners AS (
    SELECT * FROM typed
    WHERE listing_id IS NOT NULL AND seller_id IS NOT NULL AND category_id IS NOT NULL
        AND city_id IS NOT NULL AND length(title) <= 200
        AND coalesce(length(description), 0) <= 1000 AND coalesce(length(status), 0) <= 20
        AND created IS NOT NULL AND (price IS NULL OR amount IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY sent_at DESC, import_id DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM listings ANTI JOIN winners USING (listing_id)
UNION ALL
SELECT w.listing_id, w.seller_id, w.category_id, w.city_id, w.title, w.description, w.amount,
    w.created, w.status, CASE WHEN l.listing_id IS NULL THEN 0 ELSE l.view_count END,
    CASE WHEN l.listing_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM winners w LEFT JOIN listings l ON l.listing_id = w.listing_id
