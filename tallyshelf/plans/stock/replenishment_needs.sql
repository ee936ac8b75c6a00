WITH needs AS (
    SELECT *, greatest(own_stock, 0) AS shared,
        greatest(ceil((7 * velocity - coalesce(stock, 0) - edp - booked)::DECIMAL(18, 4)), 0)::BIGINT
            AS needed
    FROM @low_stock_goods WHERE velocity > 0
), served AS (
    SELECT *, sum(needed) OVER (PARTITION BY item_code ORDER BY cover, barcode NULLS FIRST) AS asked,
        (least(asked, shared) - least(asked - needed, shared))::BIGINT AS allocated
    FROM needs
)
SELECT item_code, barcode, marketplace, sku, cover, needed, allocated, needed - allocated AS shortfall
FROM served
