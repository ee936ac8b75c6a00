WITH records AS (FROM @sheet_records), merged AS (
    SELECT coalesce(m.run_date, t.run_date) AS run_date, coalesce(m.texts, t.texts) AS texts
    FROM (FROM records WHERE sheet = 'product_main') m
    FULL JOIN (FROM records WHERE sheet = 'product_test') t
        ON m.run_date = t.run_date AND m.texts[1] = t.texts[1]
)
SELECT texts[1] AS id, texts[2] AS title, texts[3] AS asin, texts[4] AS link, run_date FROM merged
