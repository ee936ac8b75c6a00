SELECT * EXCLUDE (ordinal) FROM @ordered_cards
