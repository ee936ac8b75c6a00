WITH parsed AS (
    SELECT *, @json(body) AS doc, json_extract(doc, '$.data.list[*]') AS items,
        if(endpoint = 'report', (doc ->> '$.data.page_info.total_page')::BIGINT, NULL) AS total_page
    FROM api_responses WHERE endpoint IN ('report', 'campaigns')
    QUALIFY row_number() OVER (PARTITION BY endpoint, pulled_at, account, page ORDER BY response_id) = 1
)
SELECT endpoint, pulled_at, account, page, response_id, items, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN (doc ->> 'code') IS DISTINCT FROM '0' THEN 'api_error'
        WHEN len(items) = 0 THEN 'empty_page'
        WHEN coalesce(page >= total_page, len(items) < coalesce(page_size, 1000)) THEN 'complete'
    END AS stop
FROM parsed
