WITH RECURSIVE coded AS (
    SELECT split_part(item_code, '_', 1) AS code, * FROM products WHERE code != ''
), links AS (
    SELECT x.code, y.code AS other FROM coded x JOIN coded y USING (barcode) WHERE NOT @blank(barcode)
    UNION
    SELECT x.code, y.code FROM coded x JOIN coded y USING (marketplace, fbo_sku) WHERE fbo_sku != 0
), reached AS (
    SELECT code, code AS other FROM coded
    UNION
    SELECT reached.code, links.other FROM reached JOIN links ON reached.other = links.code
)
SELECT code AS item_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY code
