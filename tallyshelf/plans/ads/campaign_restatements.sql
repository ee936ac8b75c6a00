WITH reported AS (
    FROM @report_page_rows WHERE campaign_id IS NOT NULL AND stat_day IS NOT NULL AND spend IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY campaign_id, stat_day, ad_type, pulled_at ORDER BY response_id, position)
)
SELECT campaign_id, ad_type, stat_day, pulled_at, lag(pulled_at) OVER series AS previous_pulled_at,
    spend, lag(spend) OVER series AS previous_spend, (pulled_at::DATE - stat_day)::INT AS age_days
FROM reported WINDOW series AS (PARTITION BY campaign_id, ad_type, stat_day ORDER BY pulled_at)
QUALIFY spend != previous_spend
