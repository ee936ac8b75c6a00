FROM (VALUES
    ('advertisers', ['data.advertiser_ids']),
    ('product_main', ['id', 'title', 'asin', 'link']),
    ('product_test', ['id', 'title', 'asin', 'link']),
    ('site', ['Day', 'Revenue', 'Visitors', 'Orders']),
    ('search', ['campaign.name', 'segments.date', 'metrics.impressions', 'metrics.clicks',
        'metrics.cost_micros', 'metrics.conversions', 'metrics.value_per_conversion']),
    ('shopping', ['campaign.name', 'segments.date', 'metrics.impressions', 'metrics.clicks',
        'metrics.cost_micros', 'metrics.conversions', 'metrics.value_per_conversion',
        'segments.product_item_id', 'metrics.ctr']),
    ('social', ['Campaign Name', 'Day', 'Amount Spent', 'Reach', 'Frequency', 'Link Clicks',
        'Content Views', 'Adds to Cart', 'Checkouts Initiated', 'Purchases',
        'Purchases Conversion Value', 'CPM (Cost per 1,000 Impressions)',
        'CPC (Cost per Link Click)', 'Cost per Content View', 'Cost per Add to Cart',
        'Cost per Checkout Initiated', 'Cost per Purchase', 'CPC (All)',
        'CTR (Link Click-Through Rate)'])
) AS layouts (sheet, usual)
