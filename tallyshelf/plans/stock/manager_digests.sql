SELECT recipient, last_name, sender, subject, count(card) AS cards,
    coalesce(string_agg(card, '' ORDER BY ordinal), '') AS html
FROM @digest_recipients LEFT JOIN @ordered_cards USING (last_name)
GROUP BY ALL
