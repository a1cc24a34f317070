-- Is a rating outside the five-star scale?
SELECT review_id, rating FROM reviews WHERE rating < 1 OR rating > 5
