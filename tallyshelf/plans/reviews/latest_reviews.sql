FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY parsed_at DESC) = 1
