WITH priced AS (
    SELECT *, if(marketplace = 'WB', wb_id, product_id) AS listing_id,
        (price * 10000)::HUGEINT * (if(marketplace = 'WB', 100 - discount, 100) * 10000)::HUGEINT AS p
    FROM prices WHERE marketplace IN ('WB', 'OZON') AND price != 0
), snapshots AS (
    FROM priced WHERE listing_id IS NOT NULL AND actual_date IS NOT NULL AND p IS NOT NULL
    QUALIFY price_id = max(price_id) OVER (PARTITION BY marketplace, listing_id, actual_date)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY marketplace, listing_id ORDER BY actual_date)
        - row_number() OVER (PARTITION BY marketplace, listing_id, p ORDER BY actual_date) AS run
    FROM snapshots
)
SELECT marketplace, listing_id, min(actual_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY marketplace, listing_id ORDER BY valid_from) AS valid_to,
    p / 1e10 AS selling_price, count(*) AS snapshots
FROM runs GROUP BY marketplace, listing_id, p, run
