SELECT export_id, row_no, run_date, days[2] AS ad_date, texts[1] AS campaign_name,
    filled[3] AS amount_spent, filled[4] AS reach, filled[5] AS frequency, filled[6] AS link_clicks,
    filled[7] AS content_views, filled[8] AS adds_to_cart, filled[9] AS checkouts,
    trunc(filled[10])::BIGINT AS purchases, filled[11] AS purchases_value, filled[12] AS cpm,
    filled[13] AS cpc_link, filled[14] AS cost_per_content_view, filled[15] AS cost_per_add_to_cart,
    filled[16] AS cost_per_checkout, filled[17] AS cost_per_purchase, filled[18] AS cpc_all,
    filled[19] AS ctr_link
FROM @sheet_records WHERE sheet = 'social'
