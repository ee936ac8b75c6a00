SELECT row_id, fbo_sku AS sku, brand, barcode, legal_entity, line, mp_article, first_shipped
FROM products JOIN (
    SELECT @sku(article) AS fbo_sku, min(ship_date) AS first_shipped
    FROM inventory_rows WHERE ledger = 'shipment' AND ship_date IS NOT NULL GROUP BY 1
) USING (fbo_sku)
WHERE brand IS NOT NULL
