WITH records AS (
    SELECT response_id, pulled_at, account, unnest(items) AS record, generate_subscripts(items, 1) AS n
    FROM @requested_pages WHERE endpoint = 'report' AND accepted
), merged AS (
    SELECT *, json_merge_patch(
            coalesce(record -> 'dimensions', '{}'), coalesce(record -> 'metrics', '{}')) AS f,
        [if(regexp_full_match(x, '\d+\.?\d*|\.\d+'), x, NULL)::DOUBLE FOR x IN json_extract_string(f, [
            'impressions', 'spend', 'clicks', 'conversion', 'cost_per_conversion', 'conversion_rate',
            'result', 'cost_per_result', 'result_rate', 'video_views_p100'])] AS m,
        left(f ->> 'stat_time_day', 10) AS day_text
    FROM records
)
SELECT response_id, n::INT AS position, pulled_at, account AS advertiser_id,
    f ->> 'campaign_id' AS campaign_id, f ->> 'ad_type' AS ad_type, @day(day_text) AS stat_day,
    f ->> 'currency' AS currency, m[1] AS impressions, m[2] AS spend, m[3] AS clicks,
    m[4] AS conversion, m[5] AS cost_per_conversion, m[6] AS conversion_rate, m[7] AS result,
    m[8] AS cost_per_result, m[9] AS result_rate, m[10] AS video_views_p100
FROM merged
