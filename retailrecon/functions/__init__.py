"""Column functions: code buckets, calendar arithmetic, ratios and text parsing."""
