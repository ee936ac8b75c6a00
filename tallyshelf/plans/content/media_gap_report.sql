WITH cards AS (
    SELECT wb_id AS sku, contains(media, 'jpg') AS photo, contains(media, 'mp4') AS video
    FROM wb_cards QUALIFY row_number() OVER (PARTITION BY wb_id ORDER BY card_id) = 1
), shipped AS (
    SELECT *, DATE '2025-03-31' - first_shipped AS days,
        if(days < 0, 'Еще не отгружен', days::VARCHAR) AS gap
    FROM @first_shipments WHERE barcode IS NOT NULL
)
SELECT sku, barcode, mp_article, brand, legal_entity, line, first_shipped,
    if(photo, 'Да', 'Нет') AS has_photo, if(video, 'Да', 'Нет') AS has_video,
    if(video, '0', gap) AS days_without_video, if(photo, 'Фото добавлено', gap) AS days_without_photo
FROM cards JOIN shipped USING (sku)
QUALIFY row_number() OVER (PARTITION BY sku, barcode, mp_article ORDER BY row_id) = 1
