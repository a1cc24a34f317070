WITH amounts AS (
    SELECT
        line.*,
        category,
        sub_category,
        brand,
        cost_price,
        selling_price,
        round(quantity * unit_price::DECIMAL(24, 2) * (1 - discount), 2)::DECIMAL(18, 2) AS revenue,
        round(quantity * unit_price::DECIMAL(24, 2) * discount, 2)::DECIMAL(18, 2)
            AS discount_amount,
        (quantity * cost_price)::DECIMAL(18, 2) AS cost
    FROM clean_order_items AS line JOIN clean_products USING (product_id)
)
SELECT
    *,
    (revenue - cost)::DECIMAL(18, 2) AS profit,
    CASE WHEN revenue > 0 THEN {ratio4(revenue - cost; revenue)} ELSE 0 END AS profit_margin
FROM amounts
