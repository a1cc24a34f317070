SELECT
    *,
    coalesce(
        unit_price,
        CASE WHEN product_id IS NOT NULL THEN
            round(median(unit_price::DECIMAL(20, 3)) OVER (PARTITION BY product_id), 2)
        END
    )::DECIMAL(18, 2) AS filled_price
FROM raw_order_items
WHERE quantity IS NULL OR quantity BETWEEN 1 AND 50
