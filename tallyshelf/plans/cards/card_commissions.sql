WITH listed AS (
    SELECT card_id, unnest(items) AS c, generate_subscripts(items, 1) AS n
    FROM (SELECT *, json_extract(@json(commissions), '$[*]') AS items FROM ozon_cards)
)
SELECT card_id, coalesce(n, 0)::INT AS position, product_id, c ->> 'sale_schema' AS sale_schema,
    (c ->> 'percent')::DOUBLE AS percent, (c ->> 'min_value')::DOUBLE AS min_value,
    (c ->> 'value')::DOUBLE AS value, (c ->> 'delivery_amount')::DOUBLE AS delivery_amount,
    (c ->> 'return_amount')::DOUBLE AS return_amount
FROM ozon_cards LEFT JOIN listed USING (card_id)
