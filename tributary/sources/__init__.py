"""Sources: message topics, change feeds, rule feeds and catalog tables."""
