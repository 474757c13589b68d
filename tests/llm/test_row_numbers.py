"""Row numbers stay the same however Spark splits the files, so results do not depend on live executors."""

import random

import pytest

from tributary.llm import decontamination, exact_dedup, language_model, mixing, near_dedup, substring_dedup
from tributary.llm.tables import numbered

SPLITS = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


@pytest.fixture
def docs(spark, tmp_path):
    """Made-up texts in many small row groups, in a folder whose name needs escaping."""
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(400)]
    rows = [(i, texts[i % 400], "ab"[i % 2]) for i in range(1200)]
    path = str(tmp_path / "some texts")
    (spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
     .write.option("parquet.block.size", "4096").option("parquet.page.size", "1024").parquet(path))
    return spark.read.parquet(path)


@pytest.fixture
def split(spark):
    before = {name: spark.conf.get(name) for name in SPLITS}
    yield lambda size: [spark.conf.set(name, size) for name in SPLITS]
    for name, value in before.items():
        spark.conf.set(name, value)


def test_numbers_do_not_depend_on_splits(docs, split):
    def numbers(size):
        split(size)
        found = numbered(docs, "doc_id")
        return found.rdd.getNumPartitions(), {r["doc_id"]: r["row"] for r in found.collect()}

    (few, once), (many, again) = numbers("100m"), numbers("8k")
    assert many > few
    assert once == again and len(set(once.values())) == 1200


def test_results_do_not_depend_on_splits(spark, docs, split):
    item = docs.where("doc_id = 7").first()["text"]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    split("100m")  # the first steps of each operator run now, the last ones after the change
    lazy = {
        "exact": exact_dedup.drop_copies(docs), "near": near_dedup.drop_near_copies(docs, 80),
        "benchmark": decontamination.drop_contaminated(docs, benchmark), "mix": mixing.allotments(docs),
        "repeats": substring_dedup.without_repeats(docs), "scores": language_model.text_scores(docs, docs["doc_id"] % 10 != 0)}
    split("8k")
    assert sorted(r["text"] for r in lazy["exact"].collect()) == sorted({r["text"] for r in docs.collect()})
    assert lazy["near"].select("text").distinct().count() == lazy["near"].count() == 400
    assert sorted(r["doc_id"] for r in lazy["benchmark"].collect()) == [i for i in range(1200) if i % 400 != 7]
    assert {r["size"] for r in lazy["mix"].collect()} == {60}
    assert {(r["n_words"], r["n_removed"], r["text"]) for r in lazy["repeats"].collect()} == {(60, 60, "")}
    scores = lazy["scores"].join(docs.select("doc_id", "text"), "doc_id").groupBy("text").agg({"n_tokens": "min"})
    assert {r[1] for r in scores.collect()} == {61}
    assert docs.count() == 1200


def test_a_table_that_is_not_stored_is_saved_first(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "A B"), (None, None)], "doc_id long, text string")
    kept = exact_dedup.drop_copies(docs.union(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept if r["text"]) == [(2, "A B")]
    assert len(kept) == 2
