WITH numbered AS (
    SELECT *, lower(trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' ')) AS normalized_title,
        row_number() OVER (PARTITION BY normalized_title ORDER BY created_at, listing_id) AS n
    FROM listings
)
SELECT normalized_title, min(listing_id) FILTER (n = 1) AS original_id, count(*) AS listings,
    count(*) - 1 AS copies, count(DISTINCT seller_id) AS sellers,
    count(*) FILTER (n > 1 AND status = 'active') AS active_copies
FROM numbered
GROUP BY normalized_title
HAVING count(*) > 1
