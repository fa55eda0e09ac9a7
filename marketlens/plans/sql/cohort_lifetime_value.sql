WITH members AS (
    SELECT user_id, country, date_trunc('month', registered_at)::DATE AS cohort_month FROM users
), payments (user_id, paid_at, amount) AS (
    SELECT seller_id, purchased_at, amount_paid
    FROM listing_promotions JOIN listings USING (listing_id)
    UNION ALL
    SELECT buyer_id, booked_at, booking_fee FROM view_bookings WHERE status = 'confirmed'
), aged AS (
    SELECT country, cohort_month, date_diff('month', cohort_month, paid_at)::INT AS age_months,
        user_id, amount
    FROM payments JOIN members USING (user_id)
    WHERE amount IS NOT NULL AND paid_at >= cohort_month
    UNION ALL
    SELECT DISTINCT country, cohort_month, 0, NULL, NULL FROM members
), monthly AS (
    SELECT country, cohort_month, age_months,
        (SELECT count(*) FROM members m
            WHERE m.country = a.country AND m.cohort_month = a.cohort_month) AS users,
        count(DISTINCT user_id) AS paying_users,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM aged a
    GROUP BY country, cohort_month, age_months
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY country, cohort_month ORDER BY age_months))::DOUBLE / users
        AS value_per_user
FROM monthly
