"""Restarts, replays, buffering, sharding, archives, schema evolution and catalog tables."""

import glob
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, multiset
from tributary.plans import loads as LD
from tributary.plans import expected_sql as R
from tributary.sinks import files as FS
from tributary.sources.catalog import TableDefinition, load_definition, save_definition
from tributary.sources.topics import from_committed_positions
from tributary.streaming import jobs as SJ


def _split_topic(spark, sf_dir, parts=2):
    """A copy of the news topic cut into ``parts`` files, as a stream would receive it."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = spark.read.parquet(os.path.join(sf_dir, "news_topic.parquet"))
    chunks = topic.randomSplit([1.0] * parts, seed=7)
    target = os.path.join(folder, "news_topic.parquet")
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "chunks", str(i)))
    os.makedirs(target)
    return folder, target, [glob.glob(os.path.join(folder, "chunks", str(i), "*.parquet"))[0] for i in range(parts)]


def test_count_buffered_release_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(base, "topic")
    schema = "topic_partition int, topic_offset bigint, broker_ts timestamp, msg_key string, value string"

    def add(name, offsets):
        rows = [(0, o, None, None, "x") for o in offsets]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, "staging", name))
        src = glob.glob(os.path.join(base, "staging", name, "*.parquet"))[0]
        os.makedirs(source, exist_ok=True)
        os.link(src, os.path.join(source, name + ".parquet"))

    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    add("a", range(10, 17))
    first = LD.run_count_buffered(spark, source, out, ckpt, threshold=3)
    assert sorted((r.topic_offset, r.flush_no) for r in first.collect()) == [
        (10, 0), (11, 0), (12, 0), (13, 1), (14, 1), (15, 1)]
    add("b", [17, 18])
    after = LD.run_count_buffered(spark, source, out, ckpt, threshold=3)
    assert sorted((r.topic_offset, r.flush_no) for r in after.collect())[-3:] == [(16, 2), (17, 2), (18, 2)]
    assert after.count() == 9


def test_buffered_batch_form_matches_threshold(spark, sf_small):
    released = LD.count_buffered_sink_job(spark, sf_small, threshold=7)
    per_flush = released.groupBy("topic_partition", "flush_no").count().select("count").distinct().collect()
    assert [r[0] for r in per_flush] == [7]


def test_shards_partition_the_records(spark, sf_small):
    loaded = LD.sharded_olap_load_job(spark, sf_small, shards=3)
    per_id = loaded.groupBy("news_entry_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()
    assert per_id == 0
    assert loaded.select("shard").distinct().count() == 3
    sql = ("WITH " + R.NEWS_PARSED + """
    SELECT coalesce(news_entry_id, 'null'), coalesce(country, 'null'), coalesce(language, 'null'),
           impression, click, ts, device, channel FROM parsed WHERE is_object""")
    _, expected = duckdb_rows(sql, sf_small)
    assert multiset(tuple(r)[1:] for r in loaded.collect()) == multiset(expected)


def test_replay_backfill_is_compact_and_equal(spark, sf_small):
    out = LD.topic_replay_backfill(spark, sf_small, copies=3)
    rows = out.collect()
    _, objects = duckdb_rows("WITH " + R.NEWS_PARSED + " SELECT value FROM parsed WHERE is_object", sf_small)
    assert len(rows) == 3 * len(objects)
    assert all(r.key == r.value for r in rows)
    originals = sorted(json.dumps(json.loads(v), sort_keys=True) for (v,) in objects)
    replayed = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in rows)
    assert sorted(set(replayed)) == sorted(set(originals))
    assert all(json.dumps(json.loads(r.value), ensure_ascii=False, separators=(",", ":")) == r.value for r in rows)


def test_compact_json_keeps_strings(spark):
    # Made-up message for the test: a space and a comma inside a string must survive.
    text = '{"a" : "x, y" ,  "b":[1, 2] , "c":"é \\" q"}'
    got = spark.createDataFrame([(text,)], "v string").select(LD.compact_json(F.col("v"))).first()[0]
    assert got == '{"a":"x, y","b":[1,2],"c":"é \\" q"}'


def test_evolving_table_keeps_early_files(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = LD.evolving_parquet_events(spark, sf_small, output=f"{root}/t")
    assert table.columns[-2:] == ["device", "channel"]
    widths = {len(spark.read.parquet(p).columns) for p in glob.glob(f"{root}/t/*/*.parquet")}
    assert min(widths) == 6 and max(widths) == 8
    rows = table.count()
    assert LD.evolving_parquet_events(spark, sf_small, output=f"{root}/t").count() == rows  # a second run adds nothing


def test_catalog_definition_reopens_by_name(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    definition = TableDefinition("newsdb", "mykafka", "name STRING, age INT",
                                 os.path.join(sf_small, "profile_topic.parquet"), "csv", {"topic": "profile_topic"})
    save_definition(spark, root, definition)
    assert load_definition(spark.newSession(), root, "newsdb", "mykafka") == definition


def test_committed_positions(spark):
    schema = "topic_partition int, topic_offset bigint, value string"
    topic = spark.createDataFrame([(0, 5, "a"), (0, 6, None), (1, 1, "b"), (2, 9, "c")], schema)
    got = from_committed_positions(topic, {0: 6, 1: 2}).collect()
    assert sorted((r[0], r[1]) for r in got) == [(0, 6), (2, 9)]
    latest = from_committed_positions(topic, {0: 6}, "latest").collect()
    assert [(r[0], r[1]) for r in latest] == [(0, 6)]


def test_streaming_window_count_single_batch(spark, sf_small):
    folder, topic_dir, chunk_files = _split_topic(spark, sf_small, parts=1)
    os.link(chunk_files[0], os.path.join(topic_dir, "part-0.parquet"))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    SJ.run_epoch_window_counts(spark, topic_dir, f"{state}/ckpt", f"{state}/out")
    streamed = FS.read_batches(spark, f"{state}/out")
    # One micro-batch drops nothing as late, so it emits the whole-history counts of the windows
    # that the final watermark closed.
    sql = ("WITH " + R.NEWS_PARSED + "," + R._EPOCH_USED + """
    SELECT news_entry_id, CAST(hour(make_timestamp((event_ms - event_ms % 10000) * 1000)) AS INTEGER) AS hr,
           count(*) AS cnt
    FROM used GROUP BY news_entry_id, event_ms - event_ms % 10000
    HAVING event_ms - event_ms % 10000 + 10000 <= (SELECT max(event_ms) - 5000 FROM used)""")
    assert_same_rows(streamed, sql, sf_small)


def test_streaming_country_upsert_matches_batch(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes = spark.read.parquet(os.path.join(sf_small, "country_changes.parquet")).orderBy("log_pos")
    for i, chunk in enumerate(changes.randomSplit([1.0, 1.0, 1.0], seed=3)):
        chunk.coalesce(1).write.parquet(os.path.join(base, "feed", f"c{i}"))
    SJ.run_cdc_country_count_upsert(spark, os.path.join(base, "feed", "*"), f"{base}/ckpt", f"{base}/target",
                                    f"{base}/replica", max_files_per_trigger=1)
    assert_same_rows(SJ.current_counts(spark, f"{base}/target"), R.CDC_COUNT_SQL, sf_small)


def _last_adds(rows, keys):
    last = {}
    for r in rows:
        last[tuple(r[k] for k in keys)] = r
    return last


def test_streaming_running_count_retracts(spark, sf_small):
    folder, topic_dir, chunk_files = _split_topic(spark, sf_small, parts=3)
    for i, f in enumerate(chunk_files):
        os.link(f, os.path.join(topic_dir, f"part-{i}.parquet"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    SJ.run_running_impression_count(spark, topic_dir, f"{base}/ckpt", f"{base}/out", messages_per_batch=500)
    out = spark.read.parquet(f"{base}/out").orderBy("_batch").collect()
    finals = {}
    assert len({r["_batch"] for r in out}) > 1
    for r in sorted(out, key=lambda r: (r["_batch"], r.is_add)):
        if r.is_add:
            finals[r.key] = r.cnt
        else:
            assert finals.get(r.key) == r.cnt  # a withdrawal names the count last added
    _, expected = duckdb_rows(R.RUNNING_IMPRESSION_COUNT_SQL, sf_small)
    assert finals == {k: v for k, v in expected}


def test_streaming_change_retractions_carry_counts(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes = spark.read.parquet(os.path.join(sf_small, "country_changes.parquet"))
    ordered = changes.withColumn("_third", F.ntile(3).over(Window.orderBy("log_pos")))
    for i in (1, 2, 3):
        ordered.where(F.col("_third") == i).drop("_third").coalesce(1).write.parquet(f"{base}/feed/c{i}")
    SJ.run_cdc_retract_changelog(spark, f"{base}/feed/*", f"{base}/ckpt", f"{base}/out", f"{base}/state",
                                 max_files_per_trigger=1)
    streamed = spark.read.parquet(f"{base}/out").drop("_batch")
    assert_same_rows(streamed.select("log_pos", "step", "is_add", "country", "cnt"), R.CDC_RETRACT_SQL, sf_small)


def test_streaming_lookup_retries_match_batch(spark, sf_small):
    from tributary.plans import enrichment as EN
    from tributary.streaming import lookup as LK

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = LK.run_rule_lookup(spark, os.path.join(sf_small, "news_topic.parquet"),
                               os.path.join(sf_small, "lookup_rules.parquet"), base)
    outcome = {(r.topic_partition, r.topic_offset): (r.status, r.rule_value, r.attempts)
               for r in LK.lookup_outcome(spark, paths).collect()}
    batch = EN.rule_lookup_retry_job(spark, sf_small).collect()
    assert len(outcome) == len(batch)
    for r in batch:
        status, value, attempts = outcome[(r.topic_partition, r.topic_offset)]
        assert status == r.status and value == r.rule_value
        if status == "hit":
            assert attempts == r.attempts


def test_streaming_window_count_restart_equals_uninterrupted(spark, sf_small):
    # A stop adds no batch boundary of its own once no-data batches are off, so the restarted run sees the
    # same micro-batches as the uninterrupted one and must restore state and offsets exactly.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        _restart_check(spark, sf_small)
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")


def _restart_check(spark, sf_small):
    folder, topic_dir, chunk_files = _split_topic(spark, sf_small, parts=2)
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    both = os.path.join(whole, "topic")
    os.makedirs(both)
    for i, f in enumerate(chunk_files):
        os.link(f, os.path.join(both, f"part-{i}.parquet"))
    SJ.run_epoch_window_counts(spark, both, f"{whole}/ckpt", f"{whole}/out", max_files_per_trigger=1)

    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.link(chunk_files[0], os.path.join(topic_dir, "part-0.parquet"))
    SJ.run_epoch_window_counts(spark, topic_dir, f"{split}/ckpt", f"{split}/out", max_files_per_trigger=1)
    os.link(chunk_files[1], os.path.join(topic_dir, "part-1.parquet"))
    SJ.run_epoch_window_counts(spark, topic_dir, f"{split}/ckpt", f"{split}/out", max_files_per_trigger=1)

    uninterrupted = FS.read_batches(spark, f"{whole}/out").collect()
    restarted = FS.read_batches(spark, f"{split}/out").collect()
    assert multiset(restarted) == multiset(uninterrupted)
    assert len(uninterrupted) > 0


def test_profile_reasons_agree_with_catalog_table(spark, odd_dir):
    accepted = LD.csv_topic_catalog_job(spark, odd_dir).count()
    clean = LD.profile_quarantine(spark, odd_dir).where("reason IS NULL").count()
    assert accepted == clean


def test_batch_jobs_write_their_tables(spark, sf_small):
    from tributary.plans import enrichment as EN
    from tributary.plans import news_metrics as NM

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    enriched = EN.rule_enrichment_batch(spark, sf_small, side_table=f"{root}/misses")
    misses = spark.read.parquet(f"{root}/misses")
    assert misses.count() == enriched.where("NOT hit").count()
    assert misses.where("value IS NULL").count() <= enriched.where("NOT hit AND news_entry_id IS NULL").count()
    assert_same_rows(NM.rollup_regrain(spark, sf_small, output=f"{root}/hours"), R.HOUR_REGRAIN_SQL, sf_small)
    assert_same_rows(NM.event_time_minute_rollup(spark, sf_small, output=f"{root}/minutes", rejects=f"{root}/rej"),
                     R.EVENT_TIME_ROLLUP_SQL, sf_small)
    reasons = {r[0] for r in spark.read.parquet(f"{root}/rej").select("reason").distinct().collect()}
    assert reasons <= {"no_time", "too_old", "too_new"} and reasons
    quarantined = NM.message_quarantine(spark, sf_small, quarantine=f"{root}/q")
    assert spark.read.parquet(f"{root}/q").count() == quarantined.where("reason IS NOT NULL").count()
    segments = {os.path.basename(p) for p in glob.glob(f"{root}/hours/segment=*")}
    assert segments and all(len(s) == len("segment=202603020000") for s in segments)


def test_streaming_rollup_segments_merge_to_batch(spark, sf_small):
    from tributary.plans import news_metrics as NM

    folder, topic_dir, chunk_files = _split_topic(spark, sf_small, parts=2)
    for i, f in enumerate(chunk_files):
        os.link(f, os.path.join(topic_dir, f"part-{i}.parquet"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    SJ.run_news_minute_rollup(spark, topic_dir, f"{base}/ckpt", f"{base}/segments", f"{base}/rejects",
                              max_files_per_trigger=1)
    merged = NM.read_segments(spark, f"{base}/segments", "minute")
    assert_same_rows(merged, R.MINUTE_ROLLUP_SQL, sf_small)
    assert spark.read.parquet(f"{base}/rejects").count() == 0


def test_streaming_sql_with_registered_function(spark, sf_small):
    from tributary.functions import library as L
    from tributary.functions.registry import register_instance
    from tributary.plans import functions as FN

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    register_instance(spark, "hashCode", L.hash_code(10))
    SJ.run_sql_over_news(spark, os.path.join(sf_small, "news_topic.parquet"),
                         "SELECT news_entry_id, hashCode(news_entry_id) AS hash, ts, ts1 FROM news_records",
                         f"{base}/ckpt", f"{base}/out")
    streamed = FS.read_batches(spark, f"{base}/out")
    assert multiset(streamed.collect()) == multiset(FN.udf_hash_code_job(spark, sf_small).collect())


def test_streaming_rules_table_and_change_print(spark, sf_small):
    from tributary.plans import changes as CH
    from tributary.plans import enrichment as EN

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rules = spark.read.parquet(os.path.join(sf_small, "lookup_rules.parquet"))
    for i, chunk in enumerate(rules.randomSplit([1.0, 1.0], seed=5)):
        chunk.coalesce(1).write.parquet(f"{base}/rules/r{i}")
    SJ.run_rules_current(spark, f"{base}/rules/*", f"{base}/ckpt", f"{base}/table",
                         seed=[("made-up-key", "seed_value")], max_files_per_trigger=1)
    current = SJ.latest_version(spark, f"{base}/table")
    expected = EN.rules_current_table(spark, sf_small, seed=[("made-up-key", "seed_value")])
    assert multiset(current.collect()) == multiset(expected.collect())

    SJ.run_change_print(spark, os.path.join(sf_small, "country_changes.parquet"), f"{base}/pckpt",
                        f"{base}/printed", console=False)
    printed = FS.read_batches(spark, f"{base}/printed")
    assert multiset(printed.collect()) == multiset(CH.cdc_database_change_print_job(spark, sf_small).collect())
    assert printed.select("line").distinct().count() == printed.count()


def test_signed_weights_equal_recount(spark, sf_mid):
    from tributary.operators import changelog as C
    from tributary.plans import changes as CH

    feed = CH.change_feed(spark, sf_mid)
    assert CH.cdc_feed_integrity(spark, sf_mid).count() == 0  # a consistent feed
    signed = {(r.country, r.cnt) for r in C.signed_count_per_value(feed).where("cnt <> 0").collect()}
    recount = {(r.country, r.cnt) for r in C.count_per_value(feed).collect()}
    assert signed == recount


def test_streaming_timestamp_and_arrival_counts(spark, sf_small):
    folder, topic_dir, chunk_files = _split_topic(spark, sf_small, parts=1)
    os.link(chunk_files[0], os.path.join(topic_dir, "part-0.parquet"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    SJ.run_timestamp_window_counts(spark, topic_dir, f"{base}/c1", f"{base}/ts")
    rows = FS.read_batches(spark, f"{base}/ts").collect()
    assert rows and all(r.is_add for r in rows)
    SJ.run_arrival_window_counts(spark, topic_dir, f"{base}/c2", f"{base}/arr")
    arrivals = FS.read_batches(spark, f"{base}/arr").select(
        "is_add", F.col("key").alias("news_entry_id"), F.timestamp_seconds("window").alias("window_start"), "cnt")
    # One micro-batch: every (entry, window) is added once with its full count.
    sql = ("WITH " + R.NEWS_PARSED + """
    SELECT true AS is_add, news_entry_id, make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 10000000)
           AS window_start, count(*) AS cnt
    FROM parsed WHERE is_object GROUP BY ALL""")
    assert_same_rows(arrivals, sql, sf_small)


def test_exact_window_stream_equals_batch_however_cut(spark, sf_small):
    from tributary.streaming import arrival_order as AO

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = spark.read.parquet(os.path.join(sf_small, "news_topic.parquet"))
    cut = topic.withColumn("_part", F.ntile(4).over(Window.orderBy("broker_ts", "topic_partition", "topic_offset")))
    os.makedirs(f"{base}/topic")
    for i in (1, 2, 3, 4):
        cut.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{base}/chunks/{i}")
    files = [glob.glob(f"{base}/chunks/{i}/*.parquet")[0] for i in (1, 2, 3, 4)]
    for i, f in enumerate(files[:2]):
        os.link(f, f"{base}/topic/part-{i}.parquet")
    AO.run_epoch_window_counts_exact(spark, f"{base}/topic", f"{base}/ckpt", f"{base}/out", f"{base}/state",
                                     messages_per_batch=700)
    for i, f in enumerate(files[2:], start=2):  # a restart, then two more arrival-ordered batches
        os.link(f, f"{base}/topic/part-{i}.parquet")
    AO.run_epoch_window_counts_exact(spark, f"{base}/topic", f"{base}/ckpt", f"{base}/out", f"{base}/state",
                                     messages_per_batch=400)
    streamed = FS.read_batches(spark, f"{base}/out").select("news_entry_id", "hr", "cnt")
    assert_same_rows(streamed, R.EPOCH_WINDOW_COUNTS_SQL, sf_small)


def test_change_envelopes_round_trip(spark, odd_dir):
    from tributary.sources.changes import changes_from_envelopes, changes_to_envelopes

    feed = spark.read.parquet(os.path.join(odd_dir, "country_changes.parquet"))
    back = changes_from_envelopes(changes_to_envelopes(feed))
    assert back.columns == feed.columns
    assert multiset(back.collect()) == multiset(feed.collect())


def test_catalog_view_matches_folder_definition(spark, odd_dir):
    from tributary.sources.catalog import open_table, register_view

    definition = TableDefinition("profiles_test", "mykafka", "name STRING, age INT",
                                 os.path.join(odd_dir, "profile_topic.parquet"), "csv", {"topic": "profile_topic"})
    name = register_view(spark, definition, location=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/db")
    fresh = spark.newSession()
    props = {r.key: r.value for r in fresh.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["topic"] == "profile_topic" and props["format"] == "csv"
    assert multiset(fresh.table(name).collect()) == multiset(open_table(fresh, definition).collect())
