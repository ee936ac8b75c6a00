WITH runs AS (FROM @site_daily_runs)
FROM runs r WHERE NOT EXISTS (
    SELECT run_date FROM runs WHERE revenue = r.revenue AND run_date > r.run_date
    INTERSECT SELECT run_date FROM runs WHERE site_date = r.site_date)
