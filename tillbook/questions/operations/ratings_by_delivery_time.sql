-- Do slower deliveries get worse ratings?
WITH bands AS (
    SELECT
        CASE
            WHEN delivery_days <= 3 THEN '0-3 days'
            WHEN delivery_days <= 5 THEN '4-5 days'
            WHEN delivery_days <= 7 THEN '6-7 days'
            WHEN delivery_days <= 10 THEN '8-10 days'
            ELSE '10+ days'
        END AS delivery_bucket,
        min(delivery_days) AS fastest,
        count(*) AS reviews,
        count(rating) AS ratings,
        sum(rating) AS stars
    FROM reviews JOIN orders USING (order_id)
    WHERE delivery_days IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_bucket, reviews, ratio_of(stars, ratings) AS avg_rating
FROM bands
ORDER BY fastest
