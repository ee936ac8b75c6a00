SELECT c.card_id, ordinal, e.card_id AS error_card_id, description, e.card_id != c.card_id AS misplaced
FROM (SELECT card_id, row_number() OVER (ORDER BY card_id) AS ordinal FROM ozon_cards) c
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY card_id, position) AS ordinal FROM @card_errors) e
USING (ordinal)
