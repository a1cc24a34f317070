SELECT
    review_id,
    order_id,
    customer_id,
    product_id,
    CASE WHEN filled < 1 THEN 1 WHEN filled > 5 THEN 5 ELSE round_even(filled, 0) END::INT
        AS rating,
    {date(review_date)} AS review_date
FROM (SELECT *, coalesce(rating, median(rating) OVER ()) AS filled FROM earliest_reviews)
WHERE order_id IN (SELECT order_id FROM clean_orders)
    AND customer_id IN (SELECT customer_id FROM raw_customers)
    AND product_id IN (SELECT product_id FROM raw_products)
