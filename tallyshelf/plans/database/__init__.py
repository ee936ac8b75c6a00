"""Jobs that load tables into a relational database."""
