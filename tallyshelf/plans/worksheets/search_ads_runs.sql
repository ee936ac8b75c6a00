SELECT export_id, row_no, run_date, texts[1] AS campaign_name, days[2] AS ad_date,
    numbers[3] AS impressions, numbers[4] AS clicks, numbers[5] AS cost_micros,
    numbers[6] AS conversions, filled[7] AS value_per_conversion
FROM @sheet_records WHERE sheet = 'search'
