SELECT count(*) AS deals, count(DISTINCT booking_id) AS bookings,
    coalesce(sum(deal_amount), 0)::DECIMAL(20, 2) AS gmv
FROM deals JOIN view_bookings USING (booking_id)
WHERE status = 'cancelled'
