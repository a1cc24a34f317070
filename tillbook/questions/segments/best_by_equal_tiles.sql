-- Who are the 20 best customers when each measure is cut into five tiles of equal size?
SELECT * FROM tile_scores ORDER BY rfm_sum DESC, customer_id LIMIT 20
