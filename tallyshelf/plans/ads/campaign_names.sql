WITH records AS (
    SELECT response_id, pulled_at, account, unnest(items) AS record, generate_subscripts(items, 1) AS n
    FROM @requested_pages WHERE endpoint = 'campaigns' AND accepted
)
SELECT pulled_at, record ->> 'campaign_id' AS campaign_id,
    record ->> 'campaign_name' AS campaign_name, account
FROM records WHERE campaign_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pulled_at, campaign_id ORDER BY response_id DESC, n DESC) = 1
