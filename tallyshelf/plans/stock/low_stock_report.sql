SELECT * EXCLUDE (ordinal) FROM @low_stock_goods
