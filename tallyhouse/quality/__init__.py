"""Pre-load source validation and post-load audits for missing or stale data."""
