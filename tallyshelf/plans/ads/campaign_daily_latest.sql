SELECT campaign_id, stat_day, ad_type, advertiser_id, pulled_at, impressions, spend, clicks, conversion
FROM @report_page_rows WHERE campaign_id IS NOT NULL AND stat_day IS NOT NULL
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY campaign_id, stat_day)
    AND 1 = row_number() OVER (
        PARTITION BY campaign_id, stat_day, ad_type, pulled_at ORDER BY response_id, position)
