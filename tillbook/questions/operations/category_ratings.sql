-- How well is each category rated?
-- Reviews are summed per product before they meet the catalogue.
WITH rated AS (
    SELECT product_id, count(*) AS reviews, count(rating) AS ratings, sum(rating) AS stars
    FROM reviews
    GROUP BY ALL
)
SELECT category, sum(reviews) AS review_count, ratio_of(sum(stars), sum(ratings)) AS avg_rating
FROM rated JOIN products USING (product_id)
GROUP BY category
ORDER BY avg_rating DESC, category
