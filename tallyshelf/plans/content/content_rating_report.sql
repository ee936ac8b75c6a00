WITH gathered AS (
    SELECT sku, brand, first_shipped, min([mp_article, legal_entity, line]) AS details,
        first(rating ORDER BY place) AS rating, list(if(fulfilled, description, NULL)) AS met
    FROM @latest_rating_entries JOIN @first_shipments USING (sku)
    WHERE mp_article IS NOT NULL AND legal_entity IS NOT NULL AND line IS NOT NULL
    GROUP BY ALL
), checklists AS (
    SELECT sku, details[1] AS mp_article, details[2] AS legal_entity, brand, details[3] AS line, rating,
        if(list_contains(met, 'Есть главное фото'), 'Да', 'Нет') AS main_photo,
        if(list_contains(met, 'Добавлено 3 изображения и более'), 'Да', 'Нет') AS three_photos,
        if(list_contains(met, 'Добавлено видео'), 'Да', 'Нет') AS video,
        if(list_contains(met, 'Есть краткое описание'), 'Да', 'Нет') AS short_text,
        if(list_contains(met, 'Есть подробное описание'), 'Да', 'Нет') AS long_text,
        if(list_contains(met, 'Указана половина свойств'), 'Да', 'Нет') AS half_attributes,
        first_shipped, DATE '2025-03-31' - first_shipped AS days,
        if(days < 0, 'Еще не отгружен', days::VARCHAR) AS gap,
        if(video = 'Да', '0', gap) AS days_without_video,
        if(three_photos = 'Да', 'Фото добавлено', gap) AS days_without_photo
    FROM gathered
)
SELECT * EXCLUDE (days, gap) FROM @watchlist_skus LEFT JOIN checklists USING (sku)
