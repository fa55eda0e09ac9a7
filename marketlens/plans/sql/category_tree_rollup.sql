WITH RECURSIVE walks (category_id, path, next_id) AS (
    SELECT category_id, [category_id], parent_id FROM categories
    UNION ALL
    SELECT w.category_id, list_append(path, c.category_id), c.parent_id
    FROM walks w JOIN categories c ON c.category_id = w.next_id
    WHERE NOT list_contains(path, c.category_id)
), chains AS (
    SELECT * FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY category_id)
), subtrees AS (
    SELECT above AS category_id, count(DISTINCT below) AS subtree_size,
        count(DISTINCT l.listing_id) AS listings, count(deal_id) AS deals,
        coalesce(sum(deal_amount), 0)::DECIMAL(20, 2) AS gmv
    FROM (SELECT category_id AS below, unnest(path) AS above FROM chains)
    LEFT JOIN listings l ON l.category_id = below
    LEFT JOIN view_bookings USING (listing_id)
    LEFT JOIN deals d USING (booking_id)
    GROUP BY above
)
SELECT category_id, len(path)::INT AS depth,
    CASE WHEN list_contains(path, next_id) THEN NULL ELSE path[-1] END AS root_id,
    subtree_size, listings, deals, gmv, 100 * deals::DOUBLE / nullif(listings, 0) AS liquidity_pct
FROM chains JOIN subtrees USING (category_id)
