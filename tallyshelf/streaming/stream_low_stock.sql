FROM @stock_cover WHERE cover < 7
