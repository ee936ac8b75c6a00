WITH runs AS (FROM @search_ads_runs)
FROM runs r WHERE campaign_name IN ('', ' ') OR NOT EXISTS (
    SELECT run_date FROM runs WHERE campaign_name = r.campaign_name AND run_date > r.run_date
    INTERSECT SELECT run_date FROM runs WHERE ad_date = r.ad_date)
