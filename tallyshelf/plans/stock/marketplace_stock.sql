SELECT upper(ledger) AS marketplace, sku, sum(qty)::DOUBLE AS stock,
    sum(reserved)::BIGINT AS reserved, count(*) FILTER (qty > 0) AS warehouses
FROM (
    SELECT ledger, sku, warehouse, sum(qty) AS qty, sum(reserved) AS reserved
    FROM inventory_rows WHERE ledger IN ('wb', 'ozon') AND sku IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
