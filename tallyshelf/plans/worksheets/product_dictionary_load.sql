WITH runs AS (FROM @product_dictionary_runs)
FROM runs r WHERE @blank(id) OR @blank(asin) OR NOT EXISTS (
    SELECT run_date FROM runs WHERE id = r.id AND run_date > r.run_date
    INTERSECT SELECT run_date FROM runs WHERE asin = r.asin)
