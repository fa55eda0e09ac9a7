SELECT CASE grouping(country, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
        AS grain,
    country, city_id, count(*) AS listings,
    count(*) FILTER (status = 'inactive' OR (status = 'active' AND view_count <= 0))
        AS dead_listings,
    100 * dead_listings::DOUBLE / nullif(count(*), 0) AS dead_pct
FROM listings LEFT JOIN cities USING (city_id)
GROUP BY ROLLUP (country, city_id)
