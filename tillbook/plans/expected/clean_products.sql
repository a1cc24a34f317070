SELECT
    product_id,
    {trim(product_name)} AS product_name,
    category,
    {label(sub_category)} AS sub_category,
    {trim(brand)} AS brand,
    filled_cost AS cost_price,
    CASE
        WHEN selling_price <= filled_cost THEN round(filled_cost::DECIMAL(24, 2) * 1.25, 2)
        ELSE selling_price
    END::DECIMAL(18, 2) AS selling_price
FROM costed_products
