WITH RECURSIVE outlined AS (
    FROM @outlined_pages
), requested AS (
    SELECT DISTINCT endpoint, pulled_at, account, 1::BIGINT AS page FROM outlined
    UNION ALL
    SELECT endpoint, pulled_at, account, page + 1
    FROM requested JOIN outlined USING (endpoint, pulled_at, account, page) WHERE stop IS NULL
)
SELECT * EXCLUDE (stop), if(response_id IS NULL, 'missing_page', stop) AS stop_reason,
    coalesce(stop_reason, 'complete') = 'complete' AS accepted
FROM requested LEFT JOIN outlined USING (endpoint, pulled_at, account, page)
