"""The product catalogue: listings, managers, first shipments and item code changes."""
