WITH days AS (
    SELECT item_code, ordered_at::DATE AS order_date, coalesce(sum(qty), 0)::BIGINT AS units
    FROM order_lines WHERE operation = 'Заказ' AND item_code IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(units) OVER (PARTITION BY item_code))::BIGINT AS item_units,
    units - lag(units) OVER (PARTITION BY item_code ORDER BY order_date) AS delta,
    CASE WHEN delta > 0 THEN 'Рост' WHEN delta < 0 THEN 'Падение' ELSE 'Нейтрально' END AS trend
FROM days
