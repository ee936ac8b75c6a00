WITH candidates AS (
    SELECT DISTINCT brand, sku, has_photo, has_video, coalesce(sold, 0)::BIGINT AS units
    FROM @media_gap_report LEFT JOIN (
        SELECT @sku(wb_id) AS sku, sum(qty) AS sold
        FROM order_lines WHERE operation = 'Заказ' AND marketplace = 'WB' GROUP BY 1
    ) USING (sku)
    WHERE 'Нет' IN (has_photo, has_video)
)
SELECT brand, sku, (row_number() OVER (PARTITION BY brand ORDER BY units DESC, sku))::INT AS place,
    units, has_photo, has_video
FROM candidates QUALIFY place <= 10
