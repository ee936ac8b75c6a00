WITH runs AS (FROM @shopping_ads_runs)
FROM runs r WHERE item_id = ' ' OR NOT EXISTS (
    SELECT run_date FROM runs WHERE item_id = r.item_id AND run_date > r.run_date
    INTERSECT SELECT run_date FROM runs WHERE ad_date = r.ad_date)
