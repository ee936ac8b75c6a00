WITH pulls AS (
    SELECT advertiser_id AS account, max(pulled_at) AS pulled_at FROM @advertiser_requests r
    LEFT JOIN @report_pull_status s ON s.account = r.advertiser_id AND stop_reason = 'complete'
    GROUP BY advertiser_id
), records AS (
    SELECT account, pulled_at, unnest(items) AS record FROM @requested_pages
    WHERE endpoint = 'report' AND accepted
), merged AS (
    SELECT account, pulled_at, json_merge_patch(
            coalesce(record -> 'dimensions', '{}'), coalesce(record -> 'metrics', '{}')) AS f,
        [if(regexp_full_match(x, '\d+\.?\d*|\.\d+'), x, NULL)::DOUBLE
            FOR x IN json_extract_string(f, ['impressions', 'spend', 'clicks', 'conversion'])] AS m
    FROM records
)
SELECT account AS advertiser_id, f ->> 'ad_type' AS ad_type, f ->> 'stat_time_day' AS stat_time_day,
    pulled_at, count(f) AS records, sum(m[1]) AS impressions, sum(m[2]) AS spend,
    sum(m[3]) AS clicks, sum(m[4]) AS conversion
FROM pulls LEFT JOIN merged USING (account, pulled_at) GROUP BY ALL
