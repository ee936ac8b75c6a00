SELECT sku, group_key, group_name, condition_key, description, fulfilled, rating, pulled_at
FROM @latest_rating_entries
