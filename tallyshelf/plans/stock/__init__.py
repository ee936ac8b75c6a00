"""Stock cover, margins, the low-stock report and its email digests."""
