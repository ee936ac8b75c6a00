WITH errors AS (
    SELECT card_id, product_id, fbo_sku, unnest(items) AS e, generate_subscripts(items, 1) AS n
    FROM (SELECT *, json_extract(@json(status), '$.item_errors[*]') AS items FROM ozon_cards)
)
SELECT card_id, n::INT AS position, product_id, fbo_sku, e ->> 'code' AS code, e ->> 'field' AS field,
    (e ->> 'attribute_id')::BIGINT AS attribute_id, e ->> 'state' AS state, e ->> 'level' AS level,
    e ->> 'attribute_name' AS attribute_name, e ->> 'description' AS description
FROM errors
