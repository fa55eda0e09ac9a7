WITH cancelled AS (
    SELECT booking_id, booking_fee, booked_at, (
        SELECT max(status_changed_at) FROM booking_status_changes AS changes
        WHERE changes.booking_id = bookings.booking_id AND changes.status = 'cancelled'
    ) AS cancelled_at
    FROM view_bookings AS bookings
    WHERE status = 'cancelled'
), timed AS (
    SELECT booking_id, booking_fee, (epoch_us(cancelled_at) - epoch_us(booked_at)) / 3600e6 AS delay,
        EXISTS (
            SELECT 1 FROM booking_status_changes AS changes
            WHERE changes.booking_id = cancelled.booking_id AND changes.status = 'confirmed'
                AND status_changed_at < cancelled_at
        ) AS late
    FROM cancelled
), placed AS (
    SELECT *, unnest([8, CASE WHEN delay < 0 THEN 1 WHEN delay < 1 THEN 2 WHEN delay < 6 THEN 3
        WHEN delay < 24 THEN 4 WHEN delay < 72 THEN 5 WHEN delay >= 72 THEN 6 ELSE 7 END]) AS bucket_no
    FROM timed
)
SELECT bucket_no, bucket, count(booking_id) AS cancellations,
    100 * count(booking_id) / nullif((SELECT count(*) FROM timed), 0) AS share_pct,
    count(*) FILTER (late) AS after_confirmation,
    coalesce(sum(booking_fee), 0)::DECIMAL(20, 2) AS fees, median(delay) AS median_hours
FROM (
    VALUES (1, 'before_booking'), (2, 'under_1h'), (3, '1h_to_6h'), (4, '6h_to_24h'),
        (5, '24h_to_72h'), (6, '72h_or_more'), (7, 'unknown'), (8, 'all')
) AS buckets (bucket_no, bucket)
LEFT JOIN placed USING (bucket_no)
GROUP BY bucket_no, bucket
