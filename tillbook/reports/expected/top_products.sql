SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS place, *
FROM product_performance
QUALIFY place <= 15
