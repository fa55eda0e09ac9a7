SELECT b.booking_id, listing_id, count(deal_id) AS deals, min(closed_at) AS first_closed_at,
    coalesce(sum(deal_amount), 0)::DECIMAL(20, 2) AS gmv,
    CASE WHEN count(deal_id) > 0 THEN 'closed' ELSE 'unmatched' END AS outcome
FROM view_bookings b
LEFT JOIN deals d
    ON d.booking_id = b.booking_id AND closed_at BETWEEN booked_at AND booked_at + INTERVAL 72 HOUR
WHERE status = 'confirmed' AND booked_at IS NOT NULL
GROUP BY b.booking_id, listing_id
