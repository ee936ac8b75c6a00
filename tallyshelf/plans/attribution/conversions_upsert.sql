WITH firsts AS (
    SELECT *, feed_date < DATE '2025-03-25' AS stored FROM @device_rows
    WHERE feed = 'conversions' AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appsflyer_id, event_date, stored ORDER BY row_id) = 1
)
SELECT appsflyer_id, event_date, s.row_id AS id,
    if(b.row_id IS NULL, s.campaign, b.campaign) AS campaign,
    if(b.row_id IS NULL, s.agency, b.agency) AS agency, s.country_code,
    CASE WHEN b.row_id IS NULL THEN 'kept' WHEN s.row_id IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
FROM (FROM firsts WHERE stored) s FULL JOIN (FROM firsts WHERE NOT stored) b
USING (appsflyer_id, event_date)
