WITH entries AS (
    SELECT split_part(item_code, '_', 1) AS code, name, manager FROM products
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_id) = 1
), receipts AS (
    SELECT article AS code, warehouse, sum(qty) AS qty FROM inventory_rows
    WHERE ledger = 'receipt' AND qty IS NOT NULL AND starts_with(lower(warehouse), 'основной')
    GROUP BY article, warehouse
    QUALIFY row_number() OVER (PARTITION BY article ORDER BY warehouse) = 1
), own AS (
    SELECT split_part(article, '_', 1) AS code, sum(qty) AS qty
    FROM inventory_rows WHERE ledger = 'own' GROUP BY code
)
SELECT code AS item_code, name AS catalog_name, manager, string_split(manager, ' ')[1] AS last_name,
    warehouse AS main_warehouse, receipts.qty::DOUBLE AS receiving,
    round(own.qty)::BIGINT AS own_stock
FROM (SELECT DISTINCT item_code AS code FROM order_lines WHERE item_code IS NOT NULL)
LEFT JOIN entries USING (code) LEFT JOIN receipts USING (code) LEFT JOIN own USING (code)
