WITH sent AS (
    SELECT source, card_id AS row_id, text FROM (
        UNPIVOT ozon_cards ON status, stocks, discounted_stocks, commissions
        INTO NAME source VALUE text)
    UNION ALL
    SELECT endpoint, response_id, body FROM api_responses
    WHERE endpoint IN ('rating', 'report', 'campaigns') AND body IS NOT NULL
), declared(sources, paths, expected) AS (VALUES
    ('status', '|\.item_errors#', 'object'),
    ('status', '\.(item_errors|decline_reasons)', 'list'),
    ('status', '\.(is_failed|is_created)', 'boolean'),
    ('status', '\.item_errors#\.attribute_id', 'integer'),
    ('.*stocks', '', 'object'),
    ('.*stocks', '\.(coming|present|reserved)', 'integer'),
    ('commissions', '', 'list'),
    ('commissions', '#', 'object'),
    ('commissions', '#\.(percent|min_value|value|delivery_amount|return_amount)', 'number'),
    ('rating', '(\.products#(\.groups#(\.conditions#)?)?)?', 'object'),
    ('rating', '\.products(#\.groups(#\.conditions)?)?', 'list'),
    ('rating', '\.products#\.sku', 'integer'),
    ('rating', '\.products#(\.groups#)?\.rating', 'number'),
    ('rating', '\.products#\.groups#\.conditions#\.fulfilled', 'boolean'),
    ('report|campaigns', '(\.data(\.list#|\.page_info)?)?', 'object'),
    ('report|campaigns', '\.data\.list', 'list'),
    ('report|campaigns', '\.code|\.data\.page_info\.total_page', 'integer'),
    ('report', '\.data\.list#\.(dimensions|metrics)', 'object')
), held AS (
    SELECT source, row_id, fullkey AS path, CASE
            WHEN type = 'ARRAY' THEN 'list' WHEN type = 'VARCHAR' THEN 'text'
            WHEN type IN ('OBJECT', 'BOOLEAN') THEN lower(type)
            WHEN type != 'DOUBLE' AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
            ELSE 'number' END AS found
    FROM sent, json_tree(@json(text)) WHERE type != 'NULL'
    UNION ALL
    SELECT source, row_id, '$', 'invalid' FROM sent WHERE NOT json_valid(text)
), placed AS MATERIALIZED (
    SELECT *, regexp_replace(path[2:], '\[\d+\]', '#', 'g') AS place FROM held
), places AS MATERIALIZED (
    SELECT source, place, expected FROM (SELECT DISTINCT source, place FROM placed)
    JOIN declared ON regexp_full_match(source, sources) AND regexp_full_match(place, paths)
)
SELECT source, row_id, path, expected, found FROM placed JOIN places USING (source, place)
WHERE found != expected AND (found, expected) != ('integer', 'number')
