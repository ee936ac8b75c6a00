WITH batches AS (
    SELECT *, to_json([campaign, agency, country_code]) AS held FROM @device_rows
    WHERE feed = 'conversions' AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appsflyer_id, event_date, feed_date ORDER BY row_id) = 1
), compared AS (
    SELECT *, held != lag(held) OVER (PARTITION BY appsflyer_id, event_date ORDER BY feed_date)
        AS changed
    FROM batches
)
SELECT appsflyer_id, event_date, arg_min(row_id, feed_date) AS id,
    arg_max_null(campaign, feed_date) AS campaign, arg_max_null(agency, feed_date) AS agency,
    arg_max_null(country_code, feed_date) AS country_code, min(feed_date) AS inserted_on,
    max(feed_date) AS written_on, count(*) FILTER (changed) AS revisions
FROM compared GROUP BY ALL
