SELECT row_id, appsflyer_id, feed, feed_date, install_time,
    coalesce(blocked_reason, fraud_reason) AS blocked_reason,
    coalesce(blocked_sub_reason, fraud_sub_reason) AS blocked_sub_reason
FROM @device_rows WHERE fraud
QUALIFY install_time IS NULL OR install_time >= max(feed_date) OVER () - 10
