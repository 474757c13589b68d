"""DataFrame operators: windows, rollups, change feeds, enrichment, buffering and sketches."""
