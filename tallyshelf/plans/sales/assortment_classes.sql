WITH weekly AS (
    SELECT marketplace, sku, sum(units) AS units, sum(revenue::DECIMAL(38, 6)) AS revenue
    FROM @revenue_at_order_price WHERE order_date BETWEEN '2025-02-03' AND '2025-03-30'
    GROUP BY marketplace, sku, date_trunc('week', order_date)
), sold AS (
    SELECT marketplace, sku, sum(units) AS units, sum(revenue) AS revenue,
        8 * sum(units * units) - sum(units) * sum(units) AS spread
    FROM weekly GROUP BY ALL
), stocked AS (
    SELECT upper(ledger) AS marketplace, sku, sum(qty) AS stock FROM inventory_rows
    WHERE ledger IN ('wb', 'ozon') AND sku IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sum(if(revenue > 0, revenue, 0)) OVER (PARTITION BY marketplace) AS total,
        if(revenue > 0, coalesce(sum(revenue) OVER (PARTITION BY marketplace ORDER BY revenue DESC
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0), NULL) AS above
    FROM sold FULL JOIN stocked USING (marketplace, sku)
)
SELECT marketplace, sku, coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0)::DOUBLE AS revenue,
    coalesce(stock, 0)::DOUBLE AS stock, above / total AS share_above,
    CASE WHEN above < 0.8 * total THEN 'A' WHEN above < 0.95 * total THEN 'B' ELSE 'C' END
        AS revenue_class,
    if(units > 0, sqrt(spread) / units, NULL) AS variation,
    CASE WHEN coalesce(units, 0) <= 0 THEN 'idle' WHEN 4 * spread <= units * units THEN 'X'
        WHEN spread <= units * units THEN 'Y' ELSE 'Z' END AS demand_class
FROM ranked
