SELECT pulled_at, account, max(stop_reason) AS stop_reason, count(*) FILTER (accepted) AS pages_read,
    coalesce(sum(len(items)) FILTER (accepted), 0)::BIGINT AS records,
    landed - pages_read AS pages_ignored
FROM @requested_pages
JOIN (SELECT endpoint, pulled_at, account, count(*) AS landed FROM api_responses GROUP BY ALL)
    USING (endpoint, pulled_at, account)
WHERE endpoint = 'report' GROUP BY pulled_at, account, landed
