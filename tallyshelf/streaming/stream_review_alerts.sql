SELECT review_id, marketplace, sku, parsed_at, rating, text, item_code, manager
FROM reviews LEFT JOIN @listings USING (marketplace, sku) WHERE rating <= 3
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY parsed_at) = 1
