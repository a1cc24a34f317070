SELECT
    delivery_bucket,
    min(delivery_days) AS min_delivery_days,
    count(*) AS reviews,
    {ratio(sum(rating); count(rating))} AS avg_rating
FROM clean_reviews
JOIN orders_enriched USING (order_id)
JOIN delivery_bands ON delivery_days > above AND delivery_days <= up_to
GROUP BY delivery_bucket
