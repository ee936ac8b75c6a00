SELECT * EXCLUDE (parsed_at) FROM @latest_reviews
WHERE rating <= 3 AND created_at >= '2025-03-31 12:00:00' AND created_at < '2025-03-31 14:00:00'
