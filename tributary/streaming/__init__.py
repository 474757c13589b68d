"""Structured Streaming runners: topic streams, replay-safe micro-batch handlers, stateful buffering."""
