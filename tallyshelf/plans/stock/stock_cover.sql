WITH lines AS (
    SELECT *, @sku(wb_id) AS wb, @sku(ozon_sku) AS ozon FROM order_lines
), goods AS (
    SELECT DISTINCT marketplace, if(marketplace = 'WB', wb, ozon) AS sku, barcode
    FROM lines WHERE marketplace IN ('WB', 'OZON')
), sold AS (
    SELECT 'WB' AS marketplace, wb AS sku, sum(qty) AS units
    FROM lines WHERE ordered_at >= DATE '2025-03-28' GROUP BY wb
    UNION ALL
    SELECT 'OZON', ozon, sum(qty) FROM lines WHERE ordered_at >= DATE '2025-03-28' GROUP BY ozon
), figures AS (
    SELECT g.*,
        sign(units) * ((abs(units) * 20 + 3) // 6) AS tenths,
        (SELECT sum(qty) FROM inventory_rows i
         WHERE ledger = lower(g.marketplace) AND i.sku = g.sku) AS stock,
        (SELECT coalesce(sum(qty), 0) FROM inventory_rows i
         WHERE ledger = 'edp' AND i.barcode = g.barcode) AS edp,
        (SELECT coalesce(sum(qty), 0) FROM inventory_rows i
         WHERE ledger = 'shipment' AND qty > 0 AND ship_date = DATE '2025-03-31'
            AND i.barcode != '' AND i.barcode = g.barcode) AS booked
    FROM goods g LEFT JOIN sold USING (marketplace, sku) WHERE g.sku IS NOT NULL
), scaled AS (
    SELECT *, ((coalesce(stock, 0) + edp + booked) * 10000)::HUGEINT AS supply FROM figures
)
SELECT marketplace, sku, barcode, tenths / 10 AS velocity,
    stock::DOUBLE AS stock, edp::DOUBLE AS edp, booked::DOUBLE AS booked,
    sign(supply * tenths) * ((abs(supply) + abs(tenths) * 50) // nullif(abs(tenths) * 100, 0)) / 10
        AS cover
FROM scaled
