WITH delivered AS (FROM @device_rows), activated AS (
    SELECT media_source, af_siteid AS site_id,
        appsflyer_id IN (SELECT appsflyer_id FROM delivered WHERE feed = 'realtime_fraud') AS realtime,
        appsflyer_id IN (SELECT appsflyer_id FROM delivered WHERE feed = 'postattr_fraud') AS postattr
    FROM delivered WHERE feed = 'conversions' AND event_name = 'af_realtime_activation'
    QUALIFY row_number() OVER (PARTITION BY appsflyer_id ORDER BY feed_date, row_id) = 1
)
SELECT media_source, site_id, count(*) AS devices, count(*) FILTER (realtime) AS realtime_devices,
    count(*) FILTER (postattr) AS postattr_devices,
    count(*) FILTER (realtime OR postattr) AS fraud_devices, fraud_devices / devices AS fraud_rate
FROM activated GROUP BY media_source, site_id
