"""Expected schema of each worksheet: source header, target column name and cell type."""

from tallyshelf.sources.sheets import DAY, MONEY, NUMBER, NUMBER_OR_ZERO, SheetColumn

_PRODUCT = tuple(SheetColumn(name, name) for name in ("id", "title", "asin", "link"))

_SEARCH = (
    SheetColumn("campaign.name", "campaign_name"),
    SheetColumn("segments.date", "ad_date", DAY),
    SheetColumn("metrics.impressions", "impressions", NUMBER),
    SheetColumn("metrics.clicks", "clicks", NUMBER),
    SheetColumn("metrics.cost_micros", "cost_micros", NUMBER),
    SheetColumn("metrics.conversions", "conversions", NUMBER),
    SheetColumn("metrics.value_per_conversion", "value_per_conversion", NUMBER_OR_ZERO),
)

LAYOUTS = {
    "product_main": _PRODUCT,
    "product_test": _PRODUCT,
    "site": (
        SheetColumn("Day", "site_date", DAY),
        SheetColumn("Revenue", "revenue", NUMBER),
        SheetColumn("Visitors", "visitors", NUMBER),
        SheetColumn("Orders", "orders", NUMBER),
    ),
    "search": _SEARCH,
    "shopping": (
        *_SEARCH,
        SheetColumn("segments.product_item_id", "item_id"),
        SheetColumn("metrics.ctr", "ctr", NUMBER),
    ),
    "social": (
        SheetColumn("Day", "ad_date", DAY),
        SheetColumn("Campaign Name", "campaign_name"),
        SheetColumn("Amount Spent", "amount_spent", MONEY),
        SheetColumn("Reach", "reach", MONEY),
        SheetColumn("Frequency", "frequency", MONEY),
        SheetColumn("Link Clicks", "link_clicks", MONEY),
        SheetColumn("Content Views", "content_views", MONEY),
        SheetColumn("Adds to Cart", "adds_to_cart", MONEY),
        SheetColumn("Checkouts Initiated", "checkouts", MONEY),
        SheetColumn("Purchases", "purchases", MONEY),
        SheetColumn("Purchases Conversion Value", "purchases_value", MONEY),
        SheetColumn("CPM (Cost per 1,000 Impressions)", "cpm", MONEY),
        SheetColumn("CPC (Cost per Link Click)", "cpc_link", MONEY),
        SheetColumn("Cost per Content View", "cost_per_content_view", MONEY),
        SheetColumn("Cost per Add to Cart", "cost_per_add_to_cart", MONEY),
        SheetColumn("Cost per Checkout Initiated", "cost_per_checkout", MONEY),
        SheetColumn("Cost per Purchase", "cost_per_purchase", MONEY),
        SheetColumn("CPC (All)", "cpc_all", NUMBER_OR_ZERO),
        SheetColumn("CTR (Link Click-Through Rate)", "ctr_link", NUMBER_OR_ZERO),
    ),
}
