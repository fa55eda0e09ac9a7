WITH counts AS (
    SELECT count(*) AS bookings,
        count(*) FILTER (status = 'cancelled') AS cancelled,
        count(*) FILTER (status = 'confirmed') AS confirmed,
        (SELECT count(*) FROM deals) AS deals
    FROM view_bookings
)
SELECT *,
    100 * cancelled::DOUBLE / nullif(bookings, 0) AS cancelled_pct,
    100 * deals::DOUBLE / nullif(confirmed, 0) AS close_pct
FROM counts
