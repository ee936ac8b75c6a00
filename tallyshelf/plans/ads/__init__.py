"""Campaign statistics, sponsored-product reports, and spend across all channels."""
