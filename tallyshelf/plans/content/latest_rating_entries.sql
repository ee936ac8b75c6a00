FROM @rating_entries
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY sku) AND 1 = row_number() OVER (
    PARTITION BY pulled_at, sku, group_key, group_name, condition_key, description ORDER BY place)
