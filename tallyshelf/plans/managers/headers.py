"""Column headers for the manager reports, in display order."""

from tallyshelf.plans.common import MARKETPLACES

# Headers for the low-stock sheets. Tuples hold the (WB, OZON) variants.
_LOW_STOCK = {
    "item_code": "ЛЮМ",
    "barcode": "Баркод",
    "manager": "КМ",
    "last_name": "last_name",
    "catalog_name": "Наименование 1С",
    "brand": "Бренд",
    "marketplace": "МП",
    "block": "Блок",
    "sku": ("Код WB", "sku OZON"),
    "stock": ("Остаток МП: ВБ", "Остаток МП: Озон"),
    "card_name": ("Наименование ВБ", "Наименование Озон"),
    "price": ("Ваша цена WB", "Ваша цена Озон"),
    "margin_label": ("ВП WB", "ВП Озон"),
    "image": ("Картинка ВБ", "Картинка Озон"),
    "main_warehouse": "Наименование основного склада",
    "warehouse": "Наименование склада",
    "qty": "Кол-во",
    "receiving": "Принимается",
    "own_stock": "Остатки 1С",
    "edp": "ЕДП",
    "booked": "Забронировано к отгрузке",
    "velocity": ("Средние продажи за 3 дня WB", "Средние продажи за 3 дня Озон"),
    "cover": "Оборачиваемость",
    "trend": "Динамика продаж",
}

WB_HEADERS, OZON_HEADERS = (
    {
        name: header if isinstance(header, str) else header[i]
        for name, header in _LOW_STOCK.items()
    }
    for i in range(len(MARKETPLACES))
)

# Headers for the card status report.
CARD_HEADERS = {
    "updated_at": "Дата и время обновления выгрузки",
    "fbo_sku": "SKU/Артикуль",
    "product_id": "ID продукта",
    "item_code": "ЛЮМ",
    "brand": "Бренд",
    "line": "Направление",
    "name": "Наименование",
    "is_fbo_visible": "Видимость FBO",
    "is_fbs_visible": "Видимость FBS",
    "archived": "В архиве",
    "is_discounted": "Дисконт",
    "state": "Состояние товара",
    "state_failed": "Состояние товара, на переходе в которое произошла ошибка",
    "moderate_status": "Статус модерации",
    "decline_reasons": "Причины отклонения товара",
    "validation_state": "Статус валидации",
    "state_name": "Название состояния товара",
    "state_description": "Описание состояния товара",
    "is_failed": "При создании товара возникли ошибки",
    "is_created": "Товар создан",
    "state_tooltip": "Подсказки для текущего состояния товара",
    "errors": "Ошибки при загрузке товаров",
    "stock_coming": "Остатки товаров/Ожидаемые",
    "stock_present": "Остатки товаров/На складе",
    "stock_reserved": "Остатки товаров/Зарезервировано",
    "discounted_coming": "Остатки уцененных товаров/Ожидаемые",
    "discounted_present": "Остатки уцененных товаров/На складе",
    "discounted_reserved": "Остатки уцененных товаров/Зарезервировано",
    "commission_sale_schema": "Схема продажи",
    "commission_percent": "Процент комиссии",
    "commission_min_value": "Минимальная комиссия",
    "commission_value": "Сумма комиссии",
    "commission_delivery_amount": "Стоимость доставки",
    "commission_return_amount": "Стоимость возврата",
}
