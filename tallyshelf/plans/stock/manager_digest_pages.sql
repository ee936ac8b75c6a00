WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY last_name ORDER BY ordinal) + 49) // 50 AS page_no
    FROM @ordered_cards
)
SELECT recipient, last_name, sender, subject, coalesce(page_no, 1) AS page, count(card) AS cards,
    coalesce(string_agg(card, '' ORDER BY ordinal), '') AS html
FROM @digest_recipients LEFT JOIN paged USING (last_name)
GROUP BY ALL
