"""Orders, price history, revenue and demand."""
