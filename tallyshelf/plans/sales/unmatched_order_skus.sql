WITH spelled AS (
    SELECT *, if(marketplace = 'WB', wb_id, ozon_sku) AS sku_text
    FROM order_lines WHERE marketplace IN ('WB', 'OZON')
), lines AS (
    SELECT *, @sku(sku_text) AS sku FROM spelled
)
SELECT marketplace, sku_text,
    CASE WHEN @blank(sku_text) THEN 'missing' WHEN sku IS NULL THEN 'unreadable' ELSE 'unknown' END
        AS problem,
    count(*) AS lines, max(ordered_at) AS last_ordered_at
FROM lines
WHERE NOT EXISTS (FROM products p WHERE p.marketplace = lines.marketplace AND fbo_sku = sku)
GROUP BY 1, 2, 3
