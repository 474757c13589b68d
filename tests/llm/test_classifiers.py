"""Held-out accuracy of the toxicity and language classifiers on small made-up texts."""

import random

import pytest

from tributary.llm import language_id, toxicity

#: Made-up syllables for three pretend languages, and made-up rude words.
SYLLABLES = {"aa": ["ba", "do", "ki", "mu"], "bb": ["schr", "öl", "ung", "ei"], "cc": ["eau", "que", "ç", "ion"]}
RUDE = ["grumbat", "Fnord!", "zlurk"]


def made_up_rows(n=600):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3]))) for _ in range(rng.choice([8, 40]))]
        toxic = int(rng.random() < 0.25)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), lang, toxic))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = made_up_rows()
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 !? 3", "bb"), (None, rows[0][1], None),
           (0, rows[0][1], rows[0][2]), (1003, "dokiba " * 100000, "aa")]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame([(*r[:3], 0.5, "clash") for r in rows] + [(*r, 0.5, "clash") for r in odd],
                          "doc_id long, text string, lang string, score double, row string") \
        .repartition(3).write.parquet(path)
    labels = spark.createDataFrame(
        [(r[0], r[3], "clash") for r in rows] + [(None, 1, ""), (3, None, ""), (4, rows[4][3], ""), (9999, 1, "")],
        "doc_id long, toxic int, text string")
    return rows, spark.read.parquet(path), labels


def test_toxicity(tables):
    rows, docs, labels = tables
    model = toxicity.learn(docs, labels, labels.doc_id % 3 != 1)
    found = toxicity.scores(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    toxic = {r[0]: r[3] for r in rows}
    apart = [(r.rejected, toxic[r.doc_id]) for r in found if r.doc_id in toxic and r.doc_id % 3 == 1]
    assert sum(a == b for a, b in apart) / len(apart) > 0.95
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert abs(docs.count() - kept.count() - sum(toxic.values())) < 20
    assert toxicity.scores(docs.limit(0), model).count() == 0


def test_toxicity_without_labels(tables):
    _, docs, labels = tables
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_languages(tables):
    rows, docs, _ = tables
    model = language_id.learn(docs, docs.doc_id % 5 != 0)
    found = language_id.languages(docs, model).collect()
    lang = {r[0]: r[2] for r in rows}
    apart = [r.lang_pred == lang[r.doc_id] for r in found if r.doc_id in lang and r.doc_id % 5 == 0]
    assert sum(apart) / len(apart) > 0.97
    odd = {r.doc_id: (r.lang_pred, r.score, r.accepted) for r in found if r.doc_id in (1000, 1001, 1002)}
    assert set(odd.values()) == {("und", 0.0, False)} and len(odd) == 3
    assert all(0 <= r.score <= 1 for r in found) and len(found) == docs.count()
    nothing = language_id.learn(docs.limit(0))
    assert {r.lang_pred for r in language_id.languages(docs, nothing).collect()} == {"und"}
