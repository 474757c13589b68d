"""Sinks: file tables with replay-safe batch appends, time-bucketed folders, JDBC and sharded loads."""
