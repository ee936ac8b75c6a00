SELECT time_bucket(INTERVAL 2 HOUR, created_at) AS window_start,
    window_start + INTERVAL 2 HOUR AS window_end, marketplace,
    count(DISTINCT review_id) AS negative_reviews, min(rating) AS lowest_rating
FROM reviews WHERE rating <= 3 AND created_at IS NOT NULL GROUP BY window_start, marketplace
