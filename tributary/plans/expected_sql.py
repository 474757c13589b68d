"""DuckDB SQL stating what the batch jobs return, used to test them.

Each constant is one SELECT over the source tables registered as views under
their own names (``news_topic``, ``country_changes``, ``lookup_rules``).
The news parsing rules are spelled once in :data:`NEWS_PARSED` and shared.
Timestamps are returned as UTC wall-clock TIMESTAMPs built from epoch values,
so results do not depend on the DuckDB session time zone.
"""

from __future__ import annotations

#: ISO-8601 date-time with a zone designator (RE2 syntax).
_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})"


def _whole(path: str, typ: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '{path}') AS {typ}) "
            f"WHEN json_type(j, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '{path}'), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(j, '{path}') AS {typ}) END")


def _string(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


_ISO_MS = (f"CASE WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '{_ISO}') "
           f"THEN epoch_us(TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ)) // 1000 END")

#: One row per topic position with the typed news fields; ``j`` is the value when it is a JSON object.
NEWS_PARSED = f"""
news_once AS (SELECT DISTINCT topic_partition, topic_offset, broker_ts, value FROM news_topic),
news_docs AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM news_once),
news_obj AS (SELECT *, CASE WHEN is_object THEN value END AS j FROM news_docs),
parsed AS (
  SELECT topic_partition, topic_offset, broker_ts, value, is_object,
         {_string('$.news_entry_id')} AS news_entry_id,
         {_string('$.country')} AS country,
         {_string('$.language')} AS language,
         {_string('$.device')} AS device,
         {_string('$.channel')} AS channel,
         {_whole('$.impression')} AS impression,
         {_whole('$.click')} AS click,
         {_whole('$.impression', 'INTEGER')} AS impression32,
         {_whole('$.click', 'INTEGER')} AS click32,
         {_whole('$.ts')} AS ts,
         coalesce({_whole('$.ts')}, {_ISO_MS}) AS event_ms
  FROM news_obj)"""

_EPOCH_USED = """
used AS (
  SELECT topic_partition, topic_offset, broker_ts, news_entry_id,
         (ts - ((ts % 1000) + 1000) % 1000) AS event_ms
  FROM parsed WHERE is_object AND news_entry_id IS NOT NULL AND ts IS NOT NULL)"""

_MS_USED = """
used AS (
  SELECT topic_partition, topic_offset, broker_ts, news_entry_id, event_ms
  FROM parsed WHERE is_object AND news_entry_id IS NOT NULL AND event_ms IS NOT NULL)"""

_MARKED = """
marked AS (
  SELECT *, event_ms - ((event_ms % 10000) + 10000) % 10000 AS ws,
         max(event_ms) OVER (ORDER BY broker_ts, topic_partition, topic_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM used)"""

_CLOSED_COUNTS = """
SELECT {extra} news_entry_id, CAST(hour(make_timestamp(ws * 1000)) AS INTEGER) AS hr, count(*) AS cnt
FROM marked WHERE wm IS NULL OR ws + 10000 > wm
GROUP BY news_entry_id, ws
HAVING ws + 10000 <= (SELECT max(event_ms) - 5000 FROM used)"""

EPOCH_WINDOW_COUNTS_SQL = ("WITH " + NEWS_PARSED + "," + _EPOCH_USED + "," + _MARKED
                           + _CLOSED_COUNTS.format(extra=""))

TIMESTAMP_WINDOW_COUNTS_SQL = ("WITH " + NEWS_PARSED + "," + _MS_USED + "," + _MARKED
                               + _CLOSED_COUNTS.format(extra="true AS is_add,"))

LATE_ROWS_SQL = ("WITH " + NEWS_PARSED + "," + _EPOCH_USED + "," + _MARKED + """
SELECT topic_partition, topic_offset, news_entry_id,
       make_timestamp(event_ms * 1000) AS event_time, make_timestamp(wm * 1000) AS watermark
FROM marked WHERE ws + 10000 <= wm""")

WINDOW_COUNTS_BACKFILL_SQL = ("WITH " + NEWS_PARSED + "," + _EPOCH_USED + """
SELECT news_entry_id, make_timestamp((event_ms - ((event_ms % 10000) + 10000) % 10000) * 1000) AS window_start,
       count(*) AS cnt
FROM used GROUP BY ALL""")

ARRIVAL_WINDOW_COUNTS_SQL = ("WITH " + NEWS_PARSED + """,
used AS (SELECT news_entry_id, epoch_us(broker_ts) - epoch_us(broker_ts) % 10000000 AS ws
         FROM parsed WHERE is_object)
SELECT true AS is_add, news_entry_id, CAST(hour(make_timestamp(ws)) AS INTEGER) AS hr, count(*) AS cnt
FROM used GROUP BY news_entry_id, ws
HAVING ws + 10000000 <= (SELECT max(epoch_us(broker_ts)) FROM parsed)""")

RUNNING_IMPRESSION_COUNT_SQL = ("WITH " + NEWS_PARSED + """
SELECT news_entry_id, count(impression) AS cnt FROM parsed WHERE is_object GROUP BY news_entry_id""")

#: The change feed once per log position.
_CHANGES = "ch AS (SELECT DISTINCT * FROM country_changes)"

_LAST_CHANGE = """
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY log_pos DESC) AS rn FROM ch)
         WHERE rn = 1)"""

CDC_COUNT_SQL = ("WITH " + _CHANGES + "," + _LAST_CHANGE + """
SELECT after.country AS country, count(*) AS cnt FROM last WHERE op <> 'd' GROUP BY 1""")

CDC_REPLICA_SQL = ("WITH " + _CHANGES + "," + _LAST_CHANGE + """
SELECT row_id AS id, after.country AS country, log_pos AS last_log_pos,
       make_timestamp(epoch_us(commit_ts)) AS last_commit_ts
FROM last WHERE op <> 'd'""")

CDC_RETRACT_SQL = ("WITH " + _CHANGES + """,
img AS (
  SELECT log_pos, 0 AS image_no, 1 AS weight, after.country AS country FROM ch WHERE op IN ('r', 'c')
  UNION ALL SELECT log_pos, 0, -1, before.country FROM ch WHERE op IN ('u', 'd')
  UNION ALL SELECT log_pos, 1, 1, after.country FROM ch WHERE op = 'u'),
run AS (
  SELECT *, coalesce(sum(weight) OVER (PARTITION BY country ORDER BY log_pos, image_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_cnt
  FROM img),
emitted AS (
  SELECT log_pos, image_no, 0 AS kind, false AS is_add, country, before_cnt AS cnt FROM run WHERE before_cnt > 0
  UNION ALL
  SELECT log_pos, image_no, 1, true, country, before_cnt + weight FROM run WHERE before_cnt + weight > 0)
SELECT log_pos, CAST(row_number() OVER (PARTITION BY log_pos ORDER BY image_no, kind) AS INTEGER) AS step,
       is_add, country, CAST(cnt AS BIGINT) AS cnt
FROM emitted""")

CDC_INTEGRITY_SQL = ("WITH " + _CHANGES + """,
st AS (SELECT *, lag(op) OVER w AS prev_op, lag(after) OVER w AS prev_after
       FROM ch WINDOW w AS (PARTITION BY row_id ORDER BY log_pos)),
p AS (SELECT *, coalesce(prev_op <> 'd', false) AS prev_present FROM st),
checked AS (
  SELECT log_pos, row_id, op, CASE
    WHEN (before.id IS NOT NULL AND before.id <> row_id) OR (after.id IS NOT NULL AND after.id <> row_id)
      THEN 'id_mismatch'
    WHEN op IN ('r', 'c') AND prev_present THEN 'present_on_insert'
    WHEN op IN ('u', 'd') AND NOT prev_present THEN 'absent_on_change'
    WHEN op IN ('u', 'd') AND before.country IS DISTINCT FROM (CASE WHEN prev_present THEN prev_after.country END)
      THEN 'before_mismatch' END AS problem
  FROM p)
SELECT * FROM checked WHERE problem IS NOT NULL""")

CDC_HISTORY_SQL = ("WITH " + _CHANGES + """,
hu AS (SELECT epoch_us(commit_ts) - epoch_us(commit_ts) % 3600000000 AS h FROM ch),
hours AS (SELECT unnest(range(min(h), max(h) + 3600000000, 3600000000)) AS h FROM hu),
as_of AS (
  SELECT h, op, after.country AS country,
         row_number() OVER (PARTITION BY h, row_id ORDER BY commit_ts DESC, log_pos DESC) AS rn
  FROM hours JOIN ch ON epoch_us(ch.commit_ts) < h + 3600000000)
SELECT make_timestamp(h + 3600000000) AS hour_end, country, count(*) AS cnt
FROM as_of WHERE rn = 1 AND op <> 'd' GROUP BY h, country""")


def _floor_us(expr_us: str, step_us: int) -> str:
    return f"make_timestamp(({expr_us}) - ((({expr_us}) % {step_us}) + {step_us}) % {step_us})"


_ROLLUP_SUMS = """CAST(sum(coalesce(impression, 0)) AS BIGINT) AS impression_cnt,
       CAST(sum(coalesce(click, 0)) AS BIGINT) AS click_cnt, count(*) AS count"""

MINUTE_ROLLUP_SQL = ("WITH " + NEWS_PARSED + f"""
SELECT {_floor_us('epoch_us(broker_ts)', 60_000_000)} AS minute, news_entry_id, country, language,
       {_ROLLUP_SUMS}
FROM parsed WHERE is_object GROUP BY ALL""")

HOUR_REGRAIN_SQL = ("WITH " + NEWS_PARSED + f"""
SELECT {_floor_us('epoch_us(broker_ts)', 3_600_000_000)} AS bucket, news_entry_id, country, language,
       {_ROLLUP_SUMS}
FROM parsed WHERE is_object GROUP BY ALL""")

_REASON = """CASE WHEN event_ms IS NULL THEN 'no_time'
            WHEN event_ms * 1000 < epoch_us(broker_ts) - 60000000 THEN 'too_old'
            WHEN event_ms * 1000 > epoch_us(broker_ts) + 60000000 THEN 'too_new' END"""

ACCEPTANCE_SQL = ("WITH " + NEWS_PARSED + f"""
SELECT topic_partition, topic_offset, reason IS NULL AS accepted, reason
FROM (SELECT topic_partition, topic_offset, {_REASON} AS reason FROM parsed)""")

EVENT_TIME_ROLLUP_SQL = ("WITH " + NEWS_PARSED + f"""
SELECT {_floor_us('event_ms * 1000', 60_000_000)} AS minute, news_entry_id, country, language,
       {_ROLLUP_SUMS}
FROM parsed WHERE is_object AND ({_REASON}) IS NULL GROUP BY ALL""")

QUARANTINE_SQL = ("WITH " + NEWS_PARSED + """
SELECT topic_partition, topic_offset,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT json_valid(value) THEN 'not_json'
            WHEN NOT is_object THEN 'not_object' WHEN news_entry_id IS NULL THEN 'missing_id'
            WHEN ts IS NULL THEN 'bad_ts' END AS reason,
       value AS raw
FROM parsed""")

FIELD_DRIFT_SQL = ("WITH " + NEWS_PARSED + """,
f AS (SELECT broker_ts, value, unnest(json_keys(value)) AS field FROM parsed WHERE is_object)
SELECT field, count(*) AS n_messages, make_timestamp(epoch_us(min(broker_ts))) AS first_seen,
       make_timestamp(epoch_us(max(broker_ts))) AS last_seen
FROM f WHERE json_type(json_extract(value, '$."' || field || '"')) <> 'NULL' GROUP BY field""")

TOP_ENTRIES_SQL = ("WITH " + NEWS_PARSED + f""",
c AS (SELECT {_floor_us('epoch_us(broker_ts)', 3_600_000_000)} AS hour, news_entry_id, count(*) AS est
      FROM parsed WHERE is_object AND news_entry_id IS NOT NULL GROUP BY ALL)
SELECT hour, CAST(top_rank AS INTEGER) AS top_rank, news_entry_id, est
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY est DESC, news_entry_id) AS top_rank FROM c)
WHERE top_rank <= 10""")

_RULES = """
rules AS (SELECT DISTINCT rule_key, rule_value, version, updated_at FROM lookup_rules),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rule_key ORDER BY version DESC) AS rn FROM rules)
           WHERE rn = 1)"""

RULES_CURRENT_SQL = ("WITH " + _RULES + """
SELECT rule_key, rule_value, version, make_timestamp(epoch_us(updated_at)) AS updated_at FROM latest""")

RULE_ENRICHMENT_SQL = ("WITH " + NEWS_PARSED + "," + _RULES + """
SELECT p.topic_partition, p.topic_offset, p.news_entry_id, r.rule_value IS NOT NULL AS hit, r.rule_value
FROM parsed p LEFT JOIN (SELECT rule_key, rule_value FROM latest WHERE rule_value IS NOT NULL) r
  ON p.news_entry_id = r.rule_key""")

CATEGORY_HOURLY_SQL = ("WITH " + NEWS_PARSED + "," + _RULES + f""",
m AS (SELECT * FROM parsed WHERE is_object AND news_entry_id IS NOT NULL),
cand AS (
  SELECT m.topic_partition, m.topic_offset, r.rule_value,
         row_number() OVER (PARTITION BY m.topic_partition, m.topic_offset ORDER BY r.version DESC) AS rn
  FROM m JOIN rules r ON r.rule_key = m.news_entry_id AND r.updated_at <= m.broker_ts),
v AS (SELECT m.*, c.rule_value FROM m LEFT JOIN cand c
        ON c.topic_partition = m.topic_partition AND c.topic_offset = m.topic_offset AND c.rn = 1)
SELECT {_floor_us('epoch_us(broker_ts)', 3_600_000_000)} AS hour, rule_value,
       CAST(sum(coalesce(impression, 0)) AS BIGINT) AS impressions,
       CAST(sum(coalesce(click, 0)) AS BIGINT) AS clicks, count(*) AS messages
FROM v GROUP BY ALL""")

RULE_RETRY_SQL = ("WITH " + NEWS_PARSED + "," + _RULES + """,
att AS (SELECT p.topic_partition, p.topic_offset, p.broker_ts, p.news_entry_id, t.k
        FROM parsed p, range(0, 4) t(k)),
st AS (
  SELECT a.topic_partition, a.topic_offset, a.k, r.rule_value,
         row_number() OVER (PARTITION BY a.topic_partition, a.topic_offset, a.k ORDER BY r.version DESC) AS rn
  FROM att a JOIN rules r ON r.rule_key = a.news_entry_id AND r.updated_at <= a.broker_ts + to_seconds(a.k * 60)),
first_hit AS (
  SELECT topic_partition, topic_offset, min(k) AS k FROM st WHERE rn = 1 AND rule_value IS NOT NULL GROUP BY ALL)
SELECT p.topic_partition, p.topic_offset, p.news_entry_id,
       CASE WHEN h.k IS NULL THEN 'dead' ELSE 'hit' END AS status, s.rule_value,
       CAST(coalesce(h.k + 1, 4) AS INTEGER) AS attempts
FROM parsed p
LEFT JOIN first_hit h ON h.topic_partition = p.topic_partition AND h.topic_offset = p.topic_offset
LEFT JOIN st s ON s.topic_partition = h.topic_partition AND s.topic_offset = h.topic_offset AND s.k = h.k
  AND s.rn = 1""")

_EPOCH_RECORDS = """
records AS (SELECT news_entry_id, ts, make_timestamp((ts - ((ts % 1000) + 1000) % 1000) * 1000) AS ts1
            FROM parsed WHERE is_object AND ts IS NOT NULL)"""

UDF_BY_NAME_TEXT_SQL = ("WITH " + NEWS_PARSED + "," + _EPOCH_RECORDS + """
SELECT concat_ws(',', coalesce(news_entry_id, 'null'), '124', CAST(ts AS VARCHAR), strftime(ts1, '%Y-%m-%dT%H:%M:%S'))
       AS line
FROM records""")

_OBJECTS = "objs AS (SELECT * FROM parsed WHERE is_object)"

UDF_JOIN_VALUES_SQL = ("WITH " + NEWS_PARSED + "," + _OBJECTS + """
SELECT topic_partition, topic_offset,
       coalesce(CAST(impression32 AS VARCHAR), 'null') || ' and ' || coalesce(CAST(click32 AS VARCHAR), 'null')
       || ' and ' || coalesce(CAST(ts AS VARCHAR), 'null') AS out
FROM objs""")

UDF_APPEND_PRODUCT_SQL = ("WITH " + NEWS_PARSED + "," + _OBJECTS + """
SELECT topic_partition, topic_offset,
       CASE WHEN impression32 IS NOT NULL AND click32 IS NOT NULL THEN
         coalesce(news_entry_id, 'null') ||
         CAST(((CAST(impression32 AS HUGEINT) * click32 + 2147483648) % 4294967296 + 4294967296) % 4294967296
              - 2147483648 AS VARCHAR) END AS out
FROM objs""")

UDF_OVERLOADED_SQL = ("WITH " + NEWS_PARSED + "," + _OBJECTS + """
SELECT topic_partition, topic_offset, 2 AS n_args, news_entry_id AS same FROM objs""")

UDF_WITH_SETUP_SQL = ("WITH " + NEWS_PARSED + "," + _OBJECTS + """
SELECT topic_partition, topic_offset, '$' || coalesce(country, 'null') AS out FROM objs""")

UDAF_OVER_WINDOW_SQL = ("WITH " + NEWS_PARSED + "," + _OBJECTS + """
SELECT topic_partition, topic_offset, CAST(1 AS BIGINT) AS agg FROM objs""")

RECORD_INSERT_SQL = ("WITH " + NEWS_PARSED + """
SELECT news_entry_id AS id, ts FROM parsed WHERE is_object AND news_entry_id IS NOT NULL AND ts IS NOT NULL""")

ACCEPTED_RECORDS_SQL = ("WITH " + NEWS_PARSED + """
SELECT news_entry_id AS id, ts FROM parsed WHERE is_object AND ts IS NOT NULL""")

PARQUET_HOURLY_SQL = ("WITH " + NEWS_PARSED + """
SELECT news_entry_id AS id, ts, strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt,
       strftime(make_timestamp(ts * 1000), '%H') AS hr
FROM parsed WHERE is_object AND news_entry_id IS NOT NULL AND ts IS NOT NULL""")

TYPED_RECORDS_SQL = ("WITH " + NEWS_PARSED + """
SELECT news_entry_id, country, language, impression, click, ts FROM parsed WHERE is_object""")

RAW_ARCHIVE_SQL = ("WITH " + NEWS_PARSED + """
SELECT strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt, strftime(make_timestamp(ts * 1000), '%H') AS hr,
       value AS line
FROM parsed WHERE is_object AND ts IS NOT NULL""")

ARCHIVE_HOUR_COUNTS_SQL = ("WITH " + NEWS_PARSED + """
SELECT strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt, strftime(make_timestamp(ts * 1000), '%H') AS hr,
       count(*) AS lines
FROM parsed WHERE is_object AND ts IS NOT NULL GROUP BY ALL""")

TOPIC_FROM_START_SQL = """
SELECT DISTINCT topic_partition, topic_offset, value FROM news_topic"""

EVOLVING_EVENTS_SQL = ("WITH " + NEWS_PARSED + """
SELECT news_entry_id, country, language, impression, click, ts, device, channel FROM parsed WHERE is_object""")

COUNT_BUFFERED_SQL = """
WITH t AS (SELECT DISTINCT topic_partition, topic_offset FROM news_topic),
i AS (SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset) - 1 AS i,
             count(*) OVER (PARTITION BY topic_partition) AS n
      FROM t)
SELECT topic_partition, topic_offset, CAST(i // 1000 AS BIGINT) AS flush_no FROM i WHERE i // 1000 < n // 1000"""

_CSV = '''^(?:"((?:[^"]|"")*)"|([^",][^,]*)?),(-?[0-9]+)?$'''

CSV_CATALOG_SQL = f"""
WITH t AS (SELECT DISTINCT topic_partition, topic_offset, value FROM profile_topic),
m AS (SELECT value, regexp_extract(value, '{_CSV}', 1) AS quoted, regexp_extract(value, '{_CSV}', 2) AS plain,
             regexp_extract(value, '{_CSV}', 3) AS age_text
      FROM t WHERE value IS NOT NULL AND regexp_matches(value, '{_CSV}'))
SELECT CASE WHEN starts_with(value, '"') THEN replace(quoted, '""', '"') ELSE plain END AS name,
       TRY_CAST(NULLIF(age_text, '') AS INTEGER) AS age
FROM m WHERE age_text = '' OR TRY_CAST(age_text AS INTEGER) IS NOT NULL"""

PROFILE_QUARANTINE_SQL = """
WITH t AS (SELECT DISTINCT topic_partition, topic_offset, value FROM profile_topic),
a AS (SELECT *, regexp_extract(value, ',([^,]*)$', 1) AS age_text FROM t)
SELECT topic_partition, topic_offset,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN value = '' THEN 'empty_line'
            WHEN NOT regexp_matches(value, '^(?:"(?:[^"]|"")*"|[^",][^,]*|),[^,]*$') THEN 'not_two_fields'
            WHEN NOT regexp_matches(age_text, '^(-?[0-9]+)?$') THEN 'bad_age'
            WHEN age_text <> '' AND TRY_CAST(age_text AS INTEGER) IS NULL THEN 'age_out_of_range' END AS reason,
       value AS raw
FROM a"""

RULE_COVERAGE_SQL = ("WITH " + NEWS_PARSED + "," + _RULES + f""",
m AS (SELECT * FROM parsed WHERE is_object AND news_entry_id IS NOT NULL),
cand AS (
  SELECT m.topic_partition, m.topic_offset, r.rule_value,
         row_number() OVER (PARTITION BY m.topic_partition, m.topic_offset ORDER BY r.version DESC) AS rn
  FROM m JOIN rules r ON r.rule_key = m.news_entry_id AND r.updated_at <= m.broker_ts),
v AS (SELECT m.*, c.rule_value FROM m LEFT JOIN cand c
        ON c.topic_partition = m.topic_partition AND c.topic_offset = m.topic_offset AND c.rn = 1)
SELECT {_floor_us('epoch_us(broker_ts)', 3_600_000_000)} AS hour, count(*) AS messages,
       count(rule_value) AS with_rule, count(rule_value) / count(*) AS coverage
FROM v GROUP BY ALL""")

LATE_SHARE_SQL = ("WITH " + NEWS_PARSED + "," + _EPOCH_USED + "," + _MARKED + f"""
SELECT {_floor_us('epoch_us(broker_ts)', 3_600_000_000)} AS hour, count(*) AS messages,
       count(*) FILTER (WHERE ws + 10000 <= wm) AS late,
       count(*) FILTER (WHERE ws + 10000 <= wm) / count(*) AS late_share
FROM marked GROUP BY ALL""")

CDC_CHANGE_RATE_SQL = ("WITH " + _CHANGES + f"""
SELECT {_floor_us('epoch_us(commit_ts)', 3_600_000_000)} AS hour, op, count(*) AS changes FROM ch GROUP BY ALL""")

DISTINCT_ENTRIES_SQL = ("WITH " + NEWS_PARSED + """
SELECT make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS hour, country,
       CAST(count(DISTINCT news_entry_id) AS DOUBLE) AS approx_entries
FROM parsed WHERE is_object AND news_entry_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2""")


OFFSET_AUDIT_SQL = """
WITH o AS (
  SELECT topic, topic_partition, topic_offset, count(*) AS n FROM (
    SELECT 'news' AS topic, topic_partition, topic_offset FROM news_topic
    UNION ALL SELECT 'profile', topic_partition, topic_offset FROM profile_topic) GROUP BY ALL),
g AS (SELECT *, topic_offset - row_number() OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS run FROM o),
r AS (SELECT topic, topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
             CAST(sum(n - 1) AS BIGINT) AS extra_rows FROM g GROUP BY topic, topic_partition, run)
SELECT topic, topic_partition, first_offset, last_offset,
       first_offset - lag(last_offset) OVER (PARTITION BY topic, topic_partition ORDER BY first_offset) - 1 AS missing_before,
       extra_rows
FROM r"""

TRENDING_SQL = ("WITH " + NEWS_PARSED + f""",
h AS (SELECT {_floor_us('epoch_us(broker_ts)', 3_600_000_000)} AS hour, news_entry_id,
             CAST(sum(coalesce(impression, 0)) AS BIGINT) AS impressions
      FROM parsed WHERE is_object AND news_entry_id IS NOT NULL GROUP BY ALL),
r AS (SELECT h.hour, h.news_entry_id, h.impressions, h.impressions - coalesce(b.impressions, 0) AS rise
      FROM h LEFT JOIN h b ON b.news_entry_id = h.news_entry_id AND b.hour = h.hour - INTERVAL 1 HOUR),
p AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rise DESC, news_entry_id) AS place FROM r WHERE rise > 0)
SELECT hour, CAST(place AS INTEGER) AS place, news_entry_id, impressions, rise FROM p WHERE place <= 10""")

COUNTRY_REACH_SQL = ("WITH " + NEWS_PARSED + f""",
v AS (SELECT {_floor_us('epoch_us(broker_ts)', 3_600_000_000)} AS hour, lower(trim(country, ' ')) AS country,
             CAST(sum(coalesce(impression, 0)) AS BIGINT) AS impressions
      FROM parsed WHERE is_object AND country IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT log_pos, op, row_id, after, commit_ts FROM country_changes),
s AS (SELECT hours.hour, c.row_id, max_by(CASE WHEN op <> 'd' THEN coalesce(lower(trim(after.country, ' ')), '?') ELSE '?' END,
                                          log_pos) AS country
      FROM (SELECT DISTINCT hour FROM v) hours JOIN c ON c.commit_ts < hours.hour + INTERVAL 1 HOUR GROUP BY ALL),
u AS (SELECT hour, country, count(*) AS users FROM s GROUP BY ALL)
SELECT v.hour, v.country, impressions, coalesce(users, 0) AS users,
       CASE WHEN users > 0 THEN impressions / users END AS per_user
FROM v LEFT JOIN u ON u.hour = v.hour AND u.country = v.country""")

TIME_BY_PATTERN_SQL = ("WITH " + NEWS_PARSED + """,
t AS (SELECT topic_partition, topic_offset, CASE
        WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ts * 1000)
        WHEN json_type(value, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.ts'),
             '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
        THEN try_strptime(json_extract_string(value, '$.ts'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time
      FROM parsed WHERE is_object)
SELECT *, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS shown FROM t""")

LATE_SEGMENTS_SQL = ("WITH " + NEWS_PARSED + f""",
m AS (SELECT *, {_floor_us('event_ms * 1000', 60_000_000)} AS minute,
             abs(event_ms * 1000 - epoch_us(broker_ts)) > 60000000 AS missed
      FROM parsed WHERE is_object AND event_ms BETWEEN -62135596800000 AND 253402300799999)
SELECT minute, news_entry_id, country, language, {_ROLLUP_SUMS}, count(*) FILTER (WHERE missed) AS added
FROM m WHERE minute IN (SELECT minute FROM m WHERE missed) GROUP BY minute, news_entry_id, country, language""")

ROW_HISTORY_SQL = ("WITH " + _CHANGES + """,
s AS (SELECT log_pos, row_id, commit_ts, op <> 'd' AS present, CASE WHEN op <> 'd' THEN after.country END AS country FROM ch),
p AS (SELECT *, coalesce(lag(present) OVER w, false) AS was, lag(country) OVER w AS old
      FROM s WINDOW w AS (PARTITION BY row_id ORDER BY log_pos)),
t AS (SELECT *, lead(commit_ts) OVER (PARTITION BY row_id ORDER BY log_pos) AS until
      FROM p WHERE present <> was OR (present AND country IS DISTINCT FROM old))
SELECT row_id AS id, row_number() OVER (PARTITION BY row_id ORDER BY log_pos) AS version, country,
       make_timestamp(epoch_us(commit_ts)) AS valid_from, make_timestamp(epoch_us(until)) AS valid_to
FROM t WHERE present""")

EVENTS_ONCE_SQL = """
WITH o AS (SELECT DISTINCT topic_partition, topic_offset, broker_ts, msg_key, value FROM news_topic
           WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
r AS (SELECT *, row_number() OVER (PARTITION BY msg_key, value ORDER BY broker_ts, topic_partition, topic_offset) AS rn,
             count(*) OVER (PARTITION BY msg_key, value) AS sends FROM o)
SELECT topic_partition, topic_offset, value, sends FROM r WHERE rn = 1"""

DEAD_LETTERS_SQL = ("WITH " + _RULES + """
SELECT t.topic_partition, t.topic_offset, t.news_entry_id, l.rule_value IS NOT NULL AS recovered, l.rule_value
FROM (""" + RULE_RETRY_SQL + """) t LEFT JOIN latest l ON l.rule_key = t.news_entry_id
WHERE t.status = 'dead'""")

JSON_TABLE_SQL = ("WITH " + NEWS_PARSED + """
SELECT news_entry_id, country, impression, ts,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp((ts - ((ts % 1000) + 1000) % 1000) * 1000) END AS ts1
FROM parsed WHERE is_object""")

ARRIVAL_RETRACTIONS_SQL = ("WITH " + NEWS_PARSED + f""",
n AS (SELECT {_floor_us('epoch_us(broker_ts)', 2_000_000)} AS batch_start, news_entry_id,
             {_floor_us('epoch_us(broker_ts)', 10_000_000)} AS window_start, count(*) AS added
      FROM parsed WHERE is_object GROUP BY ALL),
c AS (SELECT *, CAST(sum(added) OVER (PARTITION BY news_entry_id, window_start ORDER BY batch_start) AS BIGINT) AS cnt FROM n)
SELECT batch_start, is_add, news_entry_id, window_start, CAST(hour(window_start) AS INTEGER) AS hr,
       CASE WHEN is_add THEN cnt ELSE cnt - added END AS cnt
FROM c, (VALUES (true), (false)) k(is_add) WHERE is_add OR cnt > added""")

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

DAILY_AUDIENCE_SQL = "WITH " + NEWS_PARSED + f""",
m AS (SELECT CAST(make_timestamp(epoch_us(broker_ts)) AS DATE) AS day, translate(trim(country), {_LOWER}) AS country,
             translate(trim(language), {_LOWER}) AS language, news_entry_id, impression, click
      FROM parsed WHERE is_object AND news_entry_id IS NOT NULL)
SELECT day, CASE grouping(country, language) WHEN 0 THEN 'detail' WHEN 1 THEN 'country' WHEN 2 THEN 'language' ELSE 'day' END AS level,
       country, language, TRY_CAST(sum(coalesce(impression, 0)) AS BIGINT) AS impressions,
       TRY_CAST(sum(coalesce(click, 0)) AS BIGINT) AS clicks, count(DISTINCT news_entry_id) AS entries
FROM m GROUP BY GROUPING SETS ((day, country, language), (day, country), (day, language), (day))"""

IMPLAUSIBLE_SQL = "WITH " + NEWS_PARSED + """,
m AS (SELECT *, row_number() OVER (PARTITION BY news_entry_id ORDER BY impression) AS place, count(*) OVER (PARTITION BY news_entry_id) AS n
      FROM parsed WHERE is_object AND news_entry_id IS NOT NULL AND impression IS NOT NULL),
u AS (SELECT news_entry_id, impression AS usual FROM m WHERE place = (n + 1) // 2)
SELECT topic_partition, topic_offset, news_entry_id, impression, usual FROM m JOIN u USING (news_entry_id)
WHERE CAST(impression AS HUGEINT) > 100 * CAST(greatest(usual, 1) AS HUGEINT)"""

SESSIONS_SQL = "WITH " + NEWS_PARSED + """,
m AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY news_entry_id ORDER BY event_ms) AS quiet FROM parsed
      WHERE is_object AND news_entry_id IS NOT NULL AND event_ms BETWEEN -62135596800000 AND 253402300799999),
s AS (SELECT *, sum(CASE WHEN quiet <= 1800000 THEN 0 ELSE 1 END) OVER (
        PARTITION BY news_entry_id ORDER BY event_ms RANGE UNBOUNDED PRECEDING) AS session FROM m)
SELECT news_entry_id, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp(max(event_ms) * 1000) AS session_end,
       count(*) AS messages, TRY_CAST(sum(coalesce(impression, 0)) AS BIGINT) AS impressions
FROM s GROUP BY news_entry_id, session"""

CLICK_RATE_SQL = "WITH " + NEWS_PARSED + """
SELECT topic_partition, topic_offset, news_entry_id,
       CAST(sum(coalesce(click, 0)) OVER w AS DOUBLE) / nullif(CAST(sum(coalesce(impression, 0)) OVER w AS DOUBLE), 0) AS click_rate
FROM parsed WHERE is_object AND news_entry_id IS NOT NULL
WINDOW w AS (PARTITION BY news_entry_id ORDER BY broker_ts, topic_partition, topic_offset ROWS UNBOUNDED PRECEDING)"""

SYNC_SCRIPT_SQL = """
WITH last AS (SELECT row_id, arg_max(op, log_pos) AS op, arg_max({'c': after.country}, log_pos).c AS country FROM country_changes GROUP BY row_id),
q AS (SELECT *, coalesce(chr(39) || replace(replace(replace(replace(country, chr(92), chr(92) || chr(92)), chr(39), chr(92) || chr(39)),
                chr(10), chr(92) || 'n'), chr(13), chr(92) || 'r') || chr(39), 'NULL') AS text FROM last)
SELECT row_id, CASE WHEN op = 'd' THEN 'DELETE FROM user_country WHERE id = ' || row_id
                    ELSE 'INSERT INTO user_country (id, country) VALUES (' || row_id || ', ' || text || ') ON DUPLICATE KEY UPDATE country = ' || text
               END AS statement FROM q"""

PURGE_SQL = "WITH " + NEWS_PARSED + f""",
lines AS (SELECT make_timestamp(ts * 1000) AS t, coalesce(translate(trim(news_entry_id), {_LOWER}) = 'nw0000005', false) AS gone
          FROM parsed WHERE is_object AND ts BETWEEN -62135596800000 AND 253402300799999 AND NOT contains(value, chr(10)))
SELECT strftime(t, '%Y%m%d') AS dt, strftime(t, '%H') AS hr, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS kept
FROM lines GROUP BY ALL HAVING removed > 0"""
