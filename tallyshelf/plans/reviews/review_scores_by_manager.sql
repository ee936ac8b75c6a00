SELECT manager, date_trunc('week', created_at)::DATE AS week_start, count(*) AS reviews,
    count(*) FILTER (rating <= 3) AS negative, avg((rating <= 3)::INT) AS negative_share,
    avg(rating) AS mean_rating
FROM @latest_reviews LEFT JOIN @listings USING (marketplace, sku)
WHERE rating IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
