"""Benchmark decontamination by a prefix-filtered join on word shingles.

A benchmark item is cut into windows of consecutive words.  A window can only
occur in a document that holds all of its shingles, so it is enough to look up
its rarest one.  The places found are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import keep_rows, lower_ascii, numbered, saved, stored

WINDOW = 10
SHINGLE = 5
#: Characters between words, once A-Z are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN), "")


def _shingle(tokens: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from position ``at``; null where fewer are left."""
    parts = [F.get(tokens, at + i) for i in range(size)]
    return F.when(at + size <= F.size(tokens), F.xxhash64(F.lit(size), *parts))


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows per item: ``item_id``, ``window`` (its words) and ``id``."""
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
            .where(F.size("w") > 0)
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))))
            .select("item_id", F.slice("w", F.col("at"), F.lit(window)).alias("window")).distinct()
            .withColumn("id", F.xxhash64(F.lit(0), "window")))


def _window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Each window's shingles with their offset; a window of fewer words is one shingle."""
    parts = []
    for size in range(1, shingle + 1):
        here = windows.where(F.size("window") >= size if size == shingle else F.size("window") == size)
        parts.append(here.select("id", "window", F.explode(F.sequence(F.lit(0), F.size("window") - size))
                                 .alias("offset"))
                     .select("id", "window", "offset", F.lit(size).alias("size"),
                             _shingle(F.col("window"), F.col("offset"), size).alias("shingle")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   shingle: int = SHINGLE) -> DataFrame:
    """One row per document: its words, those inside a benchmark window, and the items they come from.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window.  Null and empty texts have no words: such documents are
    clean and such items occur nowhere.  An item without an id marks words but is not
    listed.  Repeated rows are judged alike, each on its own; extra columns are ignored.

    Benchmark tables are small next to a corpus.  Spark sends their shingles to
    all tasks only while they are under its broadcast threshold; beyond that, it
    joins by a shuffle of narrow rows.
    """
    docs = stored(docs)
    windows = saved(_windows(benchmark, window), "benchmark-windows")
    parts = saved(_window_shingles(windows.select("id", "window").dropDuplicates(["id", "window"]), shingle),
                  "benchmark-shingles")
    wanted = saved(parts.select("shingle").distinct().coalesce(1), "wanted-shingles")
    sizes = [r["size"] for r in parts.select("size").distinct().collect()] or [shingle]

    tokens = numbered(docs, words(F.col("text")).alias("w"))
    places = (tokens.select("row", "w", F.posexplode("w").alias("at", "word"))
              .select("row", "at", F.explode(F.array(*[_shingle(F.col("w"), F.col("at"), s) for s in sorted(sizes)]))
                      .alias("shingle"))
              .join(wanted, "shingle"))
    places = saved(places, "shingle-places")

    seen = places.groupBy("shingle").count()
    rarest = (parts.join(seen, "shingle", "left")
              .groupBy("id", "window").agg(
                  F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("first"))
              .where("first.count > 0")
              .select("window", F.col("first.shingle").alias("shingle"), F.col("first.offset").alias("offset")))
    rarest = saved(rarest, "rarest-shingles")
    found = (places.join(rarest, "shingle").where("at >= offset")
             .select("row", F.struct((F.col("at") - F.col("offset")).alias("start"), "window").alias("place"))
             .groupBy("row").agg(F.collect_set("place").alias("places")))

    same = lambda p: F.slice(F.col("w"), p["start"] + 1, F.size(p["window"])) == p["window"]
    checked = (numbered(docs, "doc_id", words(F.col("text")).alias("w"))
               .join(found, "row", "left")
               .select("doc_id", "row", F.size("w").cast("long").alias("n_words"),
                       F.filter("places", same).alias("places")))
    checked = saved(checked, "benchmark-places")
    covered = F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p["start"], p["start"] + F.size(p["window"]) - 1))))
    items = (checked.where(F.size("places") > 0).select("row", F.explode("places.window").alias("window")).distinct()
             .join(windows.select("window", "item_id"), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (checked.withColumn("n_hit", F.coalesce(F.when(F.size("places") > 0, F.size(covered)), F.lit(0)))
            .join(items, "row", "left")
            .select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "row"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark window, see :func:`benchmark_hits`."""
    docs = stored(docs)
    return keep_rows(docs, benchmark_hits(docs, benchmark).where("n_hit = 0"))
