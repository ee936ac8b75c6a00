WITH numbered AS (
    SELECT entity_name, fbo_sku,
        row_number() OVER (PARTITION BY entity_name ORDER BY fbo_sku) // 100 AS batch_no
    FROM ozon_cards WHERE fbo_sku != 0
)
SELECT entity_name, account_id, batch_no, count(*) AS sku_count,
    '{"skus":["' || string_agg(fbo_sku, '","' ORDER BY fbo_sku) || '"]}' AS payload
FROM numbered JOIN (
    SELECT DISTINCT entity_name, account_id FROM dictionaries
    WHERE kind = 'account' AND account_id IS NOT NULL
) USING (entity_name)
GROUP BY ALL
