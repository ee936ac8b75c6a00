WITH skus AS (
    SELECT wb_id AS sku FROM wb_cards
    UNION SELECT wb_id FROM prices WHERE marketplace = 'WB'
    UNION SELECT fbo_sku FROM products WHERE marketplace = 'WB'
), quotes AS (
    -- Prices in units of 1e-10, so that the margin is a ratio of whole numbers.
    SELECT wb_id AS sku, (price * 10000)::HUGEINT * ((100 - discount) * 10000)::HUGEINT AS p
    FROM prices WHERE marketplace = 'WB' AND price != 0 AND actual_date >= DATE '2025-03-28'
    QUALIFY row_number() OVER (PARTITION BY wb_id ORDER BY actual_date DESC, price_id DESC) = 1
), costs AS (
    SELECT fbo_sku AS sku, (a * 10000)::HUGEINT AS a, (b * 10000)::HUGEINT AS b
    FROM products WHERE marketplace = 'WB'
    QUALIFY row_number() OVER (PARTITION BY fbo_sku ORDER BY row_id) = 1
), cards AS (
    SELECT wb_id AS sku, name, media FROM wb_cards WHERE contains(lower(media), '/1.jpg')
    QUALIFY row_number() OVER (PARTITION BY wb_id ORDER BY card_id) = 1
), offers AS (
    SELECT *, p * a + b * 10000000000 AS profit
    FROM skus LEFT JOIN quotes USING (sku) LEFT JOIN costs USING (sku) LEFT JOIN cards USING (sku)
    WHERE sku IS NOT NULL
)
SELECT sku, name AS card_name, media AS image, p / 1e10 AS price,
    sign(profit) * sign(p) * ((abs(profit) + abs(p) * 5) // nullif(abs(p) * 10, 0)) / 10 AS margin
FROM offers
