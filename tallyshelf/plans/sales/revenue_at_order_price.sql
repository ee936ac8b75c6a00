WITH lines AS (
    SELECT *, if(marketplace = 'WB', @sku(wb_id), @sku(ozon_sku)) AS sku FROM order_lines
    WHERE operation = 'Заказ' AND marketplace IN ('WB', 'OZON')
        AND ordered_at IS NOT NULL AND qty IS NOT NULL
), listed AS (
    SELECT *, if(marketplace = 'WB', sku,
        (SELECT arg_min(product_id, card_id) FROM ozon_cards WHERE fbo_sku = sku)) AS listing_id
    FROM lines WHERE sku IS NOT NULL
), days AS (
    SELECT l.marketplace, sku, ordered_at::DATE AS order_date, sum(qty)::BIGINT AS units,
        coalesce(sum(qty) FILTER (selling_price IS NOT NULL), 0)::BIGINT AS priced_units,
        coalesce(sum(qty * selling_price), 0) AS revenue
    FROM listed l ASOF LEFT JOIN @price_periods p
        ON l.marketplace = p.marketplace AND l.listing_id = p.listing_id AND ordered_at >= valid_from
    GROUP BY ALL
)
SELECT days.*, a * revenue + b * priced_units AS gross_profit
FROM days LEFT JOIN @listings USING (marketplace, sku)
