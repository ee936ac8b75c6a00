SELECT fbo_sku AS sku, * FROM products
QUALIFY row_number() OVER (PARTITION BY marketplace, fbo_sku ORDER BY row_id) = 1
