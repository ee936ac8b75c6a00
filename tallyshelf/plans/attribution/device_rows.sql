SELECT * REPLACE (
        @id(appsflyer_id) AS appsflyer_id, @id(event_name) AS event_name,
        @time(install_time) AS install_time
    ), @time(event_time_dt)::DATE AS event_date, feed IN ('postattr_fraud', 'realtime_fraud') AS fraud
FROM attribution_rows WHERE NOT @blank(appsflyer_id)
