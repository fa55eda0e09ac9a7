WITH typed AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]{1,8}([.][0-9]{1,2})?')
            THEN try_cast(trim(price, ' ') AS DECIMAL(10, 2)) END AS amount,
        CASE WHEN regexp_full_match(trim(created_at, ' '), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND trim(created_at, ' ') NOT LIKE '0000%'
            THEN try_strptime(trim(created_at, ' '), '%Y-%m-%d %H:%M:%S') END AS created
    FROM listing_imports
)
SELECT import_id, listing_id, seller_id, category_id, city_id, title, description, amount AS price,
    created AS created_at, status, 0::BIGINT AS view_count,
    (typed.price IS NOT NULL AND amount IS NULL)
        OR (typed.created_at IS NOT NULL AND created IS NULL) AS unreadable
FROM typed
