"""Marketing worksheets and the five data warehouse tables loaded from them."""
