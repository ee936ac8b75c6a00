WITH cards AS (
    SELECT fbo_sku AS sku, product_id, name, primary_image FROM ozon_cards WHERE fbo_sku != 0
    QUALIFY row_number() OVER (PARTITION BY fbo_sku ORDER BY card_id) = 1
), quotes AS (
    -- Amounts in units of 1e-4 and fees in 1e-7, so that the margin is a ratio of whole numbers.
    SELECT product_id, (price * 10000)::HUGEINT AS p FROM prices WHERE marketplace = 'OZON'
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY actual_date DESC NULLS LAST, price_id DESC) = 1
), costs AS (
    SELECT fbo_sku AS sku, (a * 10000)::HUGEINT AS a, (b * 10000)::HUGEINT AS b,
        (base_price * 10000)::HUGEINT AS base, (buyout_share * 10000)::HUGEINT AS bought,
        (return_share * 10000)::HUGEINT AS returned
    FROM products WHERE marketplace = 'OZON'
    QUALIFY row_number() OVER (PARTITION BY fbo_sku ORDER BY row_id) = 1
), offers AS (
    SELECT *,
        if(p IS NULL, NULL, least(greatest(p * 55, 200000000), 5000000000)) AS fee,
        if(base IS NULL, NULL, least(greatest(base * 55, 200000000), 5000000000)) AS base_fee,
        (a * p + b * 10000) * bought + (base_fee - fee) * 10 * (bought + returned) AS top,
        p * bought * 10 AS bottom
    FROM cards LEFT JOIN quotes USING (product_id) LEFT JOIN costs USING (sku)
)
SELECT sku, product_id, name AS card_name, primary_image AS image, p / 1e4 AS price,
    fee / 1e7 AS fee, base_fee / 1e7 AS base_fee,
    sign(top) * sign(bottom) * ((abs(top) * 2 + abs(bottom)) // nullif(abs(bottom) * 2, 0)) / 10
        AS margin
FROM offers
