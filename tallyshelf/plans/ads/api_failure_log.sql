WITH checked AS (
    SELECT *, @json(body) AS doc,
        if(json_type(doc, '$.code') LIKE '%BIGINT', doc ->> 'code', NULL)::BIGINT AS own_code, CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN if(endpoint = 'rating', json_type(doc, '$.products') = 'ARRAY', own_code = 0) THEN NULL
            ELSE 'api_error'
        END AS problem
    FROM api_responses WHERE endpoint IN ('rating', 'report', 'campaigns')
), clean AS (
    SELECT endpoint, account, pulled_at FROM checked GROUP BY ALL HAVING count(problem) = 0
)
SELECT response_id, endpoint, pulled_at, account, page, problem,
    if(problem = 'bad_body', -1, own_code) AS code,
    if(json_type(doc, '$.message') = 'VARCHAR', doc ->> 'message', NULL) AS message,
    (SELECT min(c.pulled_at) FROM clean c
        WHERE c.endpoint = f.endpoint AND c.account = f.account AND c.pulled_at > f.pulled_at
    ) AS next_clean_pull
FROM checked f WHERE problem IS NOT NULL
