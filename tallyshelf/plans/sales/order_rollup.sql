SELECT (3 - grouping(marketplace) - grouping(block) - grouping(brand))::INT AS level,
    marketplace, block, brand, count(*) AS lines, count(DISTINCT item_code) AS item_count,
    coalesce(sum(qty) FILTER (operation = 'Заказ'), 0)::BIGINT AS ordered_units,
    coalesce(sum(abs(qty)) FILTER (operation = 'Возврат'), 0)::BIGINT AS returned_units,
    returned_units / nullif(ordered_units, 0) AS return_rate
FROM order_lines GROUP BY ROLLUP (marketplace, block, brand)
