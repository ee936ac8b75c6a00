WITH rated AS (
    SELECT pulled_at, response_id, unnest(items) AS product, generate_subscripts(items, 1) AS product_no
    FROM (SELECT *, json_extract(@json(body), '$.products[*]') AS items
          FROM api_responses WHERE endpoint = 'rating')
), grouped AS (
    SELECT pulled_at, response_id, product_no, (product ->> 'sku')::BIGINT AS sku,
        (product ->> 'rating')::DOUBLE AS rating,
        unnest(items) AS grp, generate_subscripts(items, 1) AS group_no
    FROM (SELECT *, json_extract(product, '$.groups[*]') AS items FROM rated)
), listed AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (SELECT *, json_extract(grp, '$.conditions[*]') AS items FROM grouped)
)
SELECT pulled_at, sku, rating, grp ->> 'key' AS group_key, grp ->> 'name' AS group_name,
    (grp ->> 'rating')::DOUBLE AS group_rating, item ->> 'key' AS condition_key,
    item ->> 'description' AS description, (item ->> 'fulfilled')::BOOLEAN AS fulfilled,
    [response_id, product_no, group_no, item_no] AS place
FROM listed WHERE sku IS NOT NULL
