SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating)
FROM (
    SELECT *
    FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY export_row) = 1
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_row) = 1
