WITH firsts AS (
    SELECT coalesce(blocked_reason, fraud_reason) AS reason,
        (feed_date - install_time::DATE)::INT AS delay_days
    FROM @device_rows WHERE fraud AND install_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appsflyer_id ORDER BY feed_date, row_id) = 1
)
SELECT DISTINCT reason, delay_days, count(*) OVER (PARTITION BY reason, delay_days) AS devices,
    cume_dist() OVER (PARTITION BY reason ORDER BY delay_days) AS share_so_far
FROM firsts
