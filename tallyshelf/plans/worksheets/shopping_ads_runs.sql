SELECT export_id, row_no, run_date, nullif(texts[8], '') AS item_id, days[2] AS ad_date,
    nullif(texts[1], '') AS campaign_name, numbers[3] AS impressions, numbers[4] AS clicks,
    numbers[5] AS cost_micros, numbers[6] AS conversions, filled[7] AS value_per_conversion,
    numbers[9] AS ctr, 'Google shopping' AS platform
FROM @sheet_records WHERE sheet = 'shopping'
