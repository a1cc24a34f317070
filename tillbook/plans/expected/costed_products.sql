WITH earliest AS (
    SELECT * REPLACE ({label(category)} AS category)
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY export_row) = 1
)
SELECT
    *,
    coalesce(
        cost_price, round(median(cost_price::DECIMAL(20, 3)) OVER (PARTITION BY category), 2)
    )::DECIMAL(18, 2) AS filled_cost
FROM earliest
