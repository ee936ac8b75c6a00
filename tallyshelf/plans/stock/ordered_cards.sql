WITH texts AS (
    SELECT *, if(marketplace = 'WB', 'ВБ', 'Озон') AS name, if(marketplace = 'WB', 'WB', 'Озон') AS code,
        [rtrim(rtrim(x::DECIMAL(28, 10)::VARCHAR, '0'), '.')
            FOR x IN [velocity, cover, stock, receiving, price]] AS numbers,
        [x.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
            FOR x IN [image, manager, brand, card_name, item_code, main_warehouse, warehouse]] AS safe
    FROM @low_stock_goods
)
SELECT item_code, barcode, marketplace, last_name, concat(
        '<img src="', safe[1], '" width="20%" height="20%"><br>',
        '<b>КМ: ', safe[2], '</b><br>',
        '<b>МП: ', marketplace, '</b><br>',
        '<b>Бренд: ', safe[3], '</b><br>',
        '<b>Наименование ', name, ': ', safe[4], '</b><br>',
        '<b>Артикул: ', sku, '</b><br>',
        '<b>ЛЮМ: ', safe[5], '</b><br>',
        '<b>Главный склад по заказам: ', safe[6], '</b><br>',
        '<b>Склад: ', safe[7], '</b><br>',
        '<b>Ср заказы общие для карточки (за 3 дня): ', numbers[1], '</b><br>',
        '<b>Оборачиваемость общая: ', numbers[2], '</b><br>',
        '<b>Остаток 1с: ', own_stock, '</b><br>',
        '<b>Остаток МП: ', name, ': ', numbers[3], '</b><br>',
        '<b>На приемке: ', numbers[4], '</b><br>',
        '<b>Ваша цена ', code, ': ', numbers[5], '</b><br>',
        '<b>ВП ', code, ': ', margin_label, '</b><br><br><br>'
    ) AS card, ordinal
FROM texts
