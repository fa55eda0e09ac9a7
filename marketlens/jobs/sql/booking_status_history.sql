WITH moments AS (
    SELECT booking_id, status_changed_at AS valid_from, arg_max(status, change_id) AS status
    FROM booking_status_changes
    WHERE status IS NOT NULL AND status_changed_at IS NOT NULL
    GROUP BY booking_id, status_changed_at
), starts AS (
    SELECT *
    FROM moments
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY booking_id ORDER BY valid_from)
), periods AS (
    SELECT booking_id, row_number() OVER in_time AS period_no, status, valid_from,
        lead(valid_from) OVER in_time AS valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY booking_id ORDER BY valid_from)
)
SELECT periods.*,
    CASE WHEN valid_to IS NULL THEN coalesce(periods.status = view_bookings.status, false) END
        AS matches_booking
FROM periods
LEFT JOIN view_bookings ON view_bookings.booking_id = periods.booking_id
