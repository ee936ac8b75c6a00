SELECT appsflyer_id, event_date, count(*) AS copies, count(DISTINCT feed_date) AS feed_days,
    min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM @device_rows
WHERE feed = 'conversions' AND event_name = 'af_realtime_activation' AND event_date IS NOT NULL
GROUP BY ALL HAVING copies > 1
