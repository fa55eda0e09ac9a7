WITH steps (step_no, step, units) AS (
    SELECT 1, 'all_listings', count(*) FROM listings
    UNION ALL SELECT 2, 'active', count(*) FROM listings WHERE status = 'active'
    UNION ALL SELECT 3, 'viewed', count(*) FROM listings WHERE status = 'active' AND view_count > 0
    UNION ALL SELECT 4, 'booked', count(*) FROM view_bookings
    UNION ALL SELECT 5, 'confirmed', count(*) FROM view_bookings WHERE status = 'confirmed'
    UNION ALL SELECT 6, 'closed', count(*) FROM deals
)
SELECT *,
    100 * units::DOUBLE / nullif(lag(units) OVER (ORDER BY step_no), 0) AS step_pct,
    100 * units::DOUBLE / nullif(first_value(units) OVER (ORDER BY step_no), 0) AS overall_pct
FROM steps
