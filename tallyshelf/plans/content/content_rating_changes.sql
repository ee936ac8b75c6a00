WITH observed AS (
    SELECT sku, pulled_at, rating, place[1:2] AS product_place,
        list_sort(list_distinct(list(if(fulfilled, description, NULL)))) AS met
    FROM @rating_entries GROUP BY sku, pulled_at, rating, product_place
    QUALIFY row_number() OVER (PARTITION BY sku, pulled_at ORDER BY product_place) = 1
)
SELECT o.sku, o.pulled_at, p.pulled_at AS previous_pulled_at, o.rating, p.rating AS previous_rating,
    [x FOR x IN o.met IF NOT list_contains(p.met, x)] AS gained,
    [x FOR x IN p.met IF NOT list_contains(o.met, x)] AS lost
FROM observed o ASOF JOIN observed p ON o.sku = p.sku AND o.pulled_at > p.pulled_at
WHERE o.rating IS DISTINCT FROM p.rating OR o.met != p.met
