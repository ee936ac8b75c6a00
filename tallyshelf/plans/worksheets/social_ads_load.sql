WITH runs AS (FROM @social_ads_runs)
FROM runs r WHERE NOT EXISTS (
    SELECT run_date FROM runs WHERE purchases_value = r.purchases_value AND run_date > r.run_date
    INTERSECT SELECT run_date FROM runs WHERE ad_date = r.ad_date)
