WITH goods AS (
    SELECT *, [rtrim(rtrim(x::DECIMAL(28, 10)::VARCHAR, '0'), '.')
        FOR x IN [stock, price, receiving, edp, booked, velocity, cover]] AS n
    FROM @low_stock_goods
)
SELECT marketplace, 1 + row_number() OVER (PARTITION BY marketplace ORDER BY ordinal) AS row_no,
    [coalesce(x, 'NaN') FOR x IN [
        item_code, barcode, manager, last_name, catalog_name, brand, marketplace, block, sku::VARCHAR,
        n[1], card_name, n[2], margin_label, image, main_warehouse, warehouse, qty::VARCHAR, n[3],
        own_stock::VARCHAR, n[4], n[5], n[6], n[7], trend]] AS cells
FROM goods
UNION ALL
SELECT marketplace, 1, [
    'ЛЮМ', 'Баркод', 'КМ', 'last_name', 'Наименование 1С', 'Бренд', 'МП', 'Блок', sku,
    'Остаток МП: ' || name, 'Наименование ' || name, 'Ваша цена ' || code, 'ВП ' || code,
    'Картинка ' || name, 'Наименование основного склада', 'Наименование склада', 'Кол-во',
    'Принимается', 'Остатки 1С', 'ЕДП', 'Забронировано к отгрузке',
    'Средние продажи за 3 дня ' || code, 'Оборачиваемость', 'Динамика продаж']
FROM (VALUES ('WB', 'Код WB', 'ВБ', 'WB'), ('OZON', 'sku OZON', 'Озон', 'Озон'))
    AS sheets(marketplace, sku, name, code)
