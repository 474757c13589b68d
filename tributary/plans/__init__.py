"""Jobs: each function reads the source tables under a folder and returns its result.

Every job takes ``(spark, source_dir, ...)`` where ``source_dir`` holds the
exported tables (``news_topic.parquet``, ``country_changes.parquet``, ...).
"""

import os


def table_path(source_dir: str, name: str) -> str:
    """Path of a source table inside ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")
