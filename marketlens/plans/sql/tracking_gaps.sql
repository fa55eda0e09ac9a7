WITH steps (step_no, step) AS (
    VALUES (1, 'user_registered'), (2, 'pet_profile_created'), (3, 'partner_discount_used'),
        (4, 'listing_created'), (5, 'promotion_purchased'), (6, 'listing_viewed'),
        (7, 'booking_created'), (8, 'booking_cancelled'), (9, 'deal_closed')
)
SELECT step_no, step, count(DISTINCT event_id) AS records, records > 0 AS tracked
FROM steps LEFT JOIN clickstream_events ON event_type = step
GROUP BY step_no, step
