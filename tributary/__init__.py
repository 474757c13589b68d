"""tributary: stream ingestion and analytics for news events on Spark.

The library turns raw message topics, change feeds and rule feeds into typed
tables and streaming results with DataFrames, Spark SQL and Structured
Streaming.  Every operator is a function from DataFrame to DataFrame that
Catalyst plans; the job functions in :mod:`tributary.plans` wire them to
sources and sinks.
"""

__version__ = "0.1.0"
