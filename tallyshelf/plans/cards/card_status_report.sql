WITH cards AS (
    SELECT *, @json(status) AS s, @json(stocks) AS k, @json(discounted_stocks) AS d,
        MAP {true: 'Да', false: 'Нет'} AS said,
        MAP {'price_sent': 'цена отправлена', 'pdf_delivered': 'pdf доставлено',
            'create_variant': 'создать вариант', 'imported': 'импортирован'} AS steps
    FROM ozon_cards
), errors AS (
    SELECT card_id, string_agg(description, '; ' ORDER BY position) AS errors
    FROM @card_errors GROUP BY card_id
)
SELECT card_id, date_trunc('second', updated_at) AS updated_at, fbo_sku, cards.product_id,
    coalesce(item_code, 'отсуствует') AS item_code, coalesce(brand, 'отсуствует') AS brand,
    coalesce(line, 'отсуствует') AS line, cards.name,
    said[is_fbo_visible] AS is_fbo_visible, said[is_fbs_visible] AS is_fbs_visible,
    said[archived] AS archived, said[is_discounted] AS is_discounted,
    coalesce(steps[s ->> 'state'], (MAP {'declined': 'отклонено', 'unmatched': 'нет совпадений',
        'moderated': 'модерируется', 'sku_created': 'артикуль создан'})[s ->> 'state'],
        s ->> 'state') AS state,
    coalesce(steps[s ->> 'state_failed'], (MAP {'pics_delivered': 'фото доставлены',
        'pics_stored': 'фото сохранены', 'validated': 'проверено', 'hang': 'висит',
        'item_created': 'товар создан', 'offer_validated': 'предложение подтверждено',
        'variant_wait': 'ожидание варианта'})[s ->> 'state_failed'],
        s ->> 'state_failed') AS state_failed,
    coalesce((MAP {'approved': 'одобрено', 'declined': 'отклонено', 'in-moderating': 'в модерации',
        'postmoderation': 'постмодерация'})[s ->> 'moderate_status'],
        s ->> 'moderate_status') AS moderate_status,
    TRY_CAST(s -> 'decline_reasons' AS VARCHAR[]) AS decline_reasons,
    coalesce((MAP {'success': 'успешно', 'fail': 'неуспешно',
        'pending': 'в процессе'})[s ->> 'validation_state'],
        s ->> 'validation_state') AS validation_state,
    s ->> 'state_name' AS state_name, s ->> 'state_description' AS state_description,
    said[(s ->> 'is_failed')::BOOLEAN] AS is_failed, said[(s ->> 'is_created')::BOOLEAN] AS is_created,
    s ->> 'state_tooltip' AS state_tooltip, coalesce(errors.errors, 'отсуствуют') AS errors,
    (k ->> 'coming')::BIGINT AS stock_coming, (k ->> 'present')::BIGINT AS stock_present,
    (k ->> 'reserved')::BIGINT AS stock_reserved, (d ->> 'coming')::BIGINT AS discounted_coming,
    (d ->> 'present')::BIGINT AS discounted_present, (d ->> 'reserved')::BIGINT AS discounted_reserved,
    sale_schema AS commission_sale_schema, percent AS commission_percent,
    min_value AS commission_min_value, value AS commission_value,
    delivery_amount AS commission_delivery_amount, return_amount AS commission_return_amount
FROM cards LEFT JOIN errors USING (card_id)
JOIN (FROM @card_commissions WHERE position <= 1) USING (card_id)
LEFT JOIN (FROM @listings WHERE marketplace = 'OZON') USING (fbo_sku)
