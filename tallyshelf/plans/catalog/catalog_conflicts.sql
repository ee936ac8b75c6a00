WITH held AS (
    SELECT marketplace, fbo_sku AS sku, field, value, count(*) AS product_rows,
        min(row_id) AS first_row_id
    FROM products UNPIVOT INCLUDE NULLS (value FOR field IN (manager, brand, legal_entity, line))
    WHERE marketplace IN ('WB', 'OZON') AND fbo_sku != 0
    GROUP BY ALL
)
SELECT *, first_row_id = min(first_row_id) OVER listing_field AS in_use FROM held
WINDOW listing_field AS (PARTITION BY marketplace, sku, field)
QUALIFY count(*) OVER listing_field > 1
