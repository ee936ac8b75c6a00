WITH recent AS (
    SELECT *, if(marketplace = 'WB', @sku(wb_id), @sku(ozon_sku)) AS sku FROM order_lines
    WHERE operation = 'Заказ' AND block IN ('бренд_1', 'бренд_2', 'бренд_3', 'бренд_4')
        AND ordered_at >= (SELECT max(ordered_at)::DATE - 3 FROM order_lines)
), low AS (
    SELECT r.*, velocity, stock, edp, booked, cover,
        row_number() OVER (ORDER BY ordered_at, line_id) AS ordinal,
        if(item_code IS NULL, NULL, coalesce(sum(qty) OVER (PARTITION BY item_code), 0)) AS total
    FROM recent r JOIN @stock_cover c ON r.marketplace = c.marketplace AND r.sku = c.sku
        AND r.barcode IS NOT DISTINCT FROM c.barcode
    WHERE cover < 7
), firsts AS (
    SELECT *, total - lag(total) OVER (ORDER BY ordinal) AS change FROM low
    QUALIFY row_number() OVER (PARTITION BY item_code, barcode ORDER BY ordinal) = 1
), offers AS (
    SELECT 'WB' AS marketplace, sku, card_name, image, price, margin FROM @wb_margins
    UNION ALL SELECT 'OZON', sku, card_name, image, price, margin FROM @ozon_margins
)
SELECT item_code, barcode, marketplace, sku, brand, block, warehouse, qty, manager, last_name,
    catalog_name, coalesce(main_warehouse, 'Отсутствует') AS main_warehouse,
    coalesce(receiving, 0) AS receiving, coalesce(own_stock, 0) AS own_stock,
    stock, edp, booked, velocity, cover,
    CASE WHEN change > 0 THEN 'Рост' WHEN change < 0 THEN 'Падение' ELSE 'Нейтрально' END AS trend,
    card_name, image, price, concat(margin::DECIMAL(18, 1), '%') AS margin_label, ordinal
FROM firsts LEFT JOIN @item_supply USING (item_code) LEFT JOIN offers USING (marketplace, sku)
