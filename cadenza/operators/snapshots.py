"""Popularity snapshots: turn landed track lookups into long-format measurements for every catalog link.

Every source link is one lookup: Deezer and Spotify and tidal report one number per track, last.fm two
(play count and listeners, written only when both are usable). A usable value is a JSON integer or a
string of decimal digits. The measurement time is the lookup's ``fetched_at`` as UTC wall-clock time, so
replaying the same payloads gives the same rows.

Appends are idempotent: each landed payload has a key (a SHA-256 over all its columns) and the store
keeps a ledger of applied keys; a payload already in the ledger appends nothing again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ids import assign_ids, max_id
from cadenza.session import cut_lineage
from cadenza.sources.payloads import DEEZER, LASTFM, SPOTIFY, TIDAL, parse_body, problem

LOOKUP_KIND = {DEEZER: "track", SPOTIFY: "track", LASTFM: "track_info", TIDAL: "track"}
EPOCH_NTZ = "1970-01-01 00:00:00"


def snapshot_worklist(recording_source: DataFrame, source_service: DataFrame) -> DataFrame:
    """One lookup per link row (repeats kept) of a known service, with the payload kind to read."""
    kind = F.when(F.col("source_id") == LASTFM, F.lit("track_info")).otherwise(F.lit("track"))
    return recording_source.join(source_service.select("source_id", F.col("name").alias("service_name")), "source_id").select(
        "recording_id", "source_id", "source_song_id", "service_name", kind.alias("kind"))


def utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp as its UTC wall-clock time, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def payload_key() -> Column:
    """Identity of a landed payload: a SHA-256 over its key columns and the SHA-256 of its body."""
    return F.sha2(F.concat_ws("\u0001", F.col("source_id").cast("string"), "kind", "request_key",
                              F.unix_micros("fetched_at").cast("string"), F.sha2("body", 256)), 256)


def _number(raw: Column, name: str) -> Column:
    """A JSON integer or a string of decimal digits; only the former may be negative."""
    negative = raw.rlike(r"^-[0-9]+\z") & F.col("body").rlike(rf'"{name}"\s*:\s*-[0-9]')
    return F.when(raw.rlike(r"^[0-9]+\z") | negative, raw.try_cast("bigint"))


def _values(source_id: int, doc: Column) -> Column:
    """array<struct<pop_measure_type_id, value>> read from a parsed lookup of this service."""
    if source_id == DEEZER:
        pairs = [(1, "rank", doc["rank"])]
    elif source_id == SPOTIFY:
        pairs = [(2, "popularity", doc["popularity"])]
    elif source_id == LASTFM:
        pairs = [(3, "playcount", doc["track"]["playcount"]), (4, "listeners", doc["track"]["listeners"])]
    else:
        pairs = [(5, "popularity", doc["popularity"])]
    return F.array(*[F.struct(F.lit(t).cast("long").alias("pop_measure_type_id"), _number(v, name).alias("value"))
                     for t, name, v in pairs])


def parsed_lookups(landed: DataFrame) -> DataFrame:
    """Distinct lookup payloads with their measurements (``_values``), a failure ``reason`` or null, and
    their ``_payload`` key.

    Bodies are parsed where they land and only the extracted values travel: identical redelivered rows
    collapse on (key columns, body hash), so no JSON body is shuffled.
    """
    lookups = landed.filter(
        ((F.col("kind") == "track") & F.col("source_id").isin(DEEZER, SPOTIFY, TIDAL))
        | ((F.col("kind") == "track_info") & (F.col("source_id") == LASTFM))
    )
    values = None
    for source_id in (DEEZER, SPOTIFY, LASTFM, TIDAL):
        kind = LOOKUP_KIND[source_id]
        branch = _values(source_id, parse_body(source_id, kind))
        cond = F.col("source_id") == source_id
        values = F.when(cond, branch) if values is None else values.when(cond, branch)
    missing = F.exists(F.col("_values"), lambda v: v["value"].isNull())
    return (
        lookups.select("source_id", "kind", "request_key", "fetched_at", payload_key().alias("_payload"),
                       values.alias("_values"), problem().alias("_problem"))
        .withColumn("reason", F.coalesce(F.col("_problem"), F.when(missing, F.lit("missing_value"))))
        .drop("_problem")
        .dropDuplicates(["_payload"])
    )


def _links_with_copies(worklist: DataFrame) -> DataFrame:
    """Distinct links with how many identical link rows stand behind each (joined once, expanded after)."""
    return worklist.groupBy("recording_id", "source_id", "source_song_id", "kind").agg(F.count(F.lit(1)).alias("_copies"))


def snapshot_extract(worklist: DataFrame, landed: DataFrame, with_key: bool = False) -> DataFrame:
    """Measurements (type, date, value, recording) for every usable lookup of every link row."""
    return extract_from_lookups(worklist, parsed_lookups(landed), with_key)


def extract_from_lookups(worklist: DataFrame, lookups: DataFrame, with_key: bool = False) -> DataFrame:
    ok = lookups.filter(F.col("reason").isNull())
    links = _links_with_copies(worklist)
    matched = ok.join(links, (ok.source_id == links.source_id) & (ok.request_key == links.source_song_id)
                      & (ok.kind == links.kind)).drop(links.source_id).drop(links.kind)
    rows = matched.select(
        "recording_id", utc_wall_clock(F.col("fetched_at")).alias("date"), F.explode("_values").alias("_v"),
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"), "_payload")
    cols = [F.col("_v.pop_measure_type_id").alias("pop_measure_type_id"), "date",
            F.col("_v.value").alias("value"), "recording_id"]
    return rows.select(*cols, *(["_copy", "_payload"] if with_key else []))


def snapshot_rejects(worklist: DataFrame, landed: DataFrame) -> DataFrame:
    """Failed lookups with a reason, and links with no lookup at all ('not_fetched')."""
    return rejects_from_lookups(worklist, parsed_lookups(landed))


def rejects_from_lookups(worklist: DataFrame, lookups: DataFrame, include_unfetched: bool = True) -> DataFrame:
    links = worklist.select("recording_id", "source_id", "source_song_id", "kind").distinct()
    cond = (lookups.source_id == links.source_id) & (lookups.request_key == links.source_song_id) & (lookups.kind == links.kind)
    failed = lookups.filter(F.col("reason").isNotNull()).join(links, cond).select(
        links.recording_id, links.source_id, links.source_song_id, lookups.fetched_at, lookups.reason)
    if not include_unfetched:
        return failed.distinct()
    fetched = lookups.select(F.col("source_id").alias("_s"), F.col("request_key").alias("_k"), F.col("kind").alias("_kind")).distinct()
    unfetched = links.join(fetched, (links.source_id == fetched._s) & (links.source_song_id == fetched._k)
                           & (links.kind == fetched._kind), "left_anti").select(
        "recording_id", "source_id", "source_song_id", F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit("not_fetched").alias("reason"))
    return failed.unionByName(unfetched).distinct()


def failing_links(worklist: DataFrame, landed: DataFrame) -> DataFrame:
    """Links whose lookups have failed ever since the last usable one: since when, how often and why.

    Lookups are grouped by what they asked for, before they meet the links. The order in which they landed doesn't matter.
    """
    key = ["source_id", "kind", "request_key"]
    lookups = cut_lineage(parsed_lookups(landed).select(*key, "fetched_at", "reason"))
    usable = lookups.filter(F.col("reason").isNull()).groupBy(*key).agg(F.max("fetched_at").alias("last_success"))
    failing = (
        lookups.filter(F.col("reason").isNotNull())
        .join(usable, key, "left")
        .filter(F.col("last_success").isNull() | (F.col("fetched_at") > F.col("last_success")))
        .groupBy(*key)
        .agg(F.max("last_success").alias("last_success"), F.min("fetched_at").alias("failing_since"),
             F.max("fetched_at").alias("last_failure"), F.count(F.lit(1)).alias("failures"),
             F.array_sort(F.collect_set("reason")).alias("reasons"))
        .withColumnRenamed("request_key", "source_song_id")
    )
    links = worklist.select("recording_id", "source_id", "source_song_id", "kind").distinct()
    return links.join(failing, ["source_id", "kind", "source_song_id"]).select(
        "recording_id", "source_id", "source_song_id", "last_success", "failing_since", "last_failure", "failures", "reasons")


@dataclass(frozen=True)
class AppendResult:
    fact: DataFrame  # the whole fact after the append
    appended: DataFrame  # the new rows, with their ids
    ledger: DataFrame  # payloads applied so far, for each recording


LEDGER_SCHEMA = "payload_key string, recording_id bigint"


def snapshot_append(fact: DataFrame, worklist: DataFrame, landed: DataFrame | None, ledger: DataFrame | None = None,
                    base_id: int | None = None, lookups: DataFrame | None = None) -> AppendResult:
    """Append the measurements of payloads not yet in ``ledger`` for a recording; new ids continue after the largest
    existing id in a stable order of (payload, recording, type, copy). Existing rows are untouched.
    ``lookups`` may be given instead of ``landed`` when the payloads are already parsed."""
    spark = fact.sparkSession
    lookups = lookups if lookups is not None else parsed_lookups(landed)
    ledger = (ledger if ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)).select("payload_key", "recording_id")
    measured = extract_from_lookups(worklist, lookups, with_key=True)
    fresh = measured.join(ledger.withColumnRenamed("payload_key", "_payload"), ["_payload", "recording_id"], "left_anti")
    base = base_id if base_id is not None else max_id(fact, "popularity_measure_id")
    appended = assign_ids(fresh, ["_payload", "recording_id", "pop_measure_type_id", "_copy"], base,
                          "popularity_measure_id").select(
        "popularity_measure_id", "pop_measure_type_id", "date", "value", "recording_id")
    new_ledger = ledger.unionByName(fresh.select(F.col("_payload").alias("payload_key"), "recording_id").distinct())
    whole = fact.select("popularity_measure_id", "pop_measure_type_id", "date", "value", "recording_id").unionByName(appended)
    return AppendResult(whole, appended, new_ledger)


# Reference SQL (DuckDB).
SNAPSHOT_WORKLIST_SQL = """
SELECT r.recording_id, r.source_id, r.source_song_id, s.name AS service_name,
       CASE WHEN r.source_id = 3 THEN 'track_info' ELSE 'track' END AS kind
FROM recording_source r JOIN source_service s ON s.source_id = r.source_id
"""

SNAPSHOT_EXTRACT_SQL = """
WITH lk AS (SELECT DISTINCT * FROM landed_payload
            WHERE (kind = 'track' AND source_id IN (1, 2, 4)) OR (kind = 'track_info' AND source_id = 3)),
ok AS (SELECT * FROM lk WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
       AND json_extract(body, '$.error') IS NULL AND json_extract(body, '$.status') IS NULL),
raw AS (
  SELECT source_id, request_key, fetched_at, body, 1 AS t, json_extract_string(body, '$.rank') AS v FROM ok WHERE source_id = 1
  UNION ALL SELECT source_id, request_key, fetched_at, body, 2, json_extract_string(body, '$.popularity') FROM ok WHERE source_id = 2
  UNION ALL SELECT source_id, request_key, fetched_at, body, 3, json_extract_string(body, '$.track.playcount') FROM ok WHERE source_id = 3
  UNION ALL SELECT source_id, request_key, fetched_at, body, 4, json_extract_string(body, '$.track.listeners') FROM ok WHERE source_id = 3
  UNION ALL SELECT source_id, request_key, fetched_at, body, 5, json_extract_string(body, '$.popularity') FROM ok WHERE source_id = 4),
vals AS (SELECT *, CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS value FROM raw),
complete AS (SELECT source_id, request_key, fetched_at, body FROM vals GROUP BY ALL HAVING count(value) = count(*))
SELECT CAST(v.t AS BIGINT) AS pop_measure_type_id, CAST(v.fetched_at AS TIMESTAMP) AS date, v.value, r.recording_id
FROM vals v
JOIN complete c ON c.source_id = v.source_id AND c.request_key = v.request_key AND c.fetched_at = v.fetched_at AND c.body = v.body
JOIN recording_source r ON r.source_id = v.source_id AND r.source_song_id = v.request_key
JOIN source_service s ON s.source_id = r.source_id
"""

# Failed lookups, with a reason.
_FAILED_SQL = """
WITH lk AS (SELECT DISTINCT * FROM landed_payload
            WHERE (kind = 'track' AND source_id IN (1, 2, 4)) OR (kind = 'track_info' AND source_id = 3)),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM lk),
r AS (SELECT source_id, kind, request_key, fetched_at, body,
             CASE WHEN valid_body IS NULL OR json_type(valid_body) <> 'OBJECT' THEN 'unparsable'
                  WHEN json_extract(valid_body, '$.error') IS NOT NULL OR json_extract(valid_body, '$.status') IS NOT NULL
                  THEN 'error' END AS r0
      FROM v),
ok AS (SELECT * FROM r WHERE r0 IS NULL),
raws AS (SELECT source_id, request_key, fetched_at, body,
                CASE source_id WHEN 1 THEN [json_extract_string(body, '$.rank')]
                               WHEN 2 THEN [json_extract_string(body, '$.popularity')]
                               WHEN 3 THEN [json_extract_string(body, '$.track.playcount'),
                                            json_extract_string(body, '$.track.listeners')]
                               ELSE [json_extract_string(body, '$.popularity')] END AS vs
         FROM ok),
missing AS (SELECT source_id, request_key, fetched_at, body FROM raws
            WHERE len(list_filter(vs, lambda v: NOT coalesce(regexp_full_match(v, '-?[0-9]+')
                                                             AND TRY_CAST(v AS BIGINT) IS NOT NULL, false))) > 0),
failed AS (SELECT source_id, request_key, fetched_at, r0 AS reason FROM r WHERE r0 IS NOT NULL
           UNION ALL SELECT source_id, request_key, fetched_at, 'missing_value' FROM missing),
"""

SNAPSHOT_REJECTS_SQL = _FAILED_SQL + """
links AS (SELECT DISTINCT rs.recording_id, rs.source_id, rs.source_song_id
          FROM recording_source rs JOIN source_service s ON s.source_id = rs.source_id)
SELECT DISTINCT l.recording_id, l.source_id, l.source_song_id, f.fetched_at, f.reason
FROM failed f JOIN links l ON l.source_id = f.source_id AND l.source_song_id = f.request_key
UNION
SELECT l.recording_id, l.source_id, l.source_song_id, CAST(NULL AS TIMESTAMPTZ), 'not_fetched'
FROM links l WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.source_id = l.source_id AND lk.request_key = l.source_song_id)
"""

FAILING_LINKS_SQL = _FAILED_SQL + """
links AS (SELECT DISTINCT rs.recording_id, rs.source_id, rs.source_song_id
          FROM recording_source rs JOIN source_service s ON s.source_id = rs.source_id),
usable AS (SELECT source_id, request_key, max(fetched_at) AS last_success FROM (
             SELECT source_id, kind, request_key, fetched_at, body FROM ok
             EXCEPT SELECT m.source_id, ok.kind, m.request_key, m.fetched_at, m.body
                    FROM missing m JOIN ok USING (source_id, request_key, fetched_at, body)) GROUP BY ALL)
SELECT l.recording_id, l.source_id, l.source_song_id, u.last_success, min(f.fetched_at) AS failing_since,
       max(f.fetched_at) AS last_failure, count(*) AS failures, list_sort(list(DISTINCT f.reason)) AS reasons
FROM failed f JOIN links l ON l.source_id = f.source_id AND l.source_song_id = f.request_key
LEFT JOIN usable u ON u.source_id = f.source_id AND u.request_key = f.request_key
WHERE u.last_success IS NULL OR f.fetched_at > u.last_success
GROUP BY l.recording_id, l.source_id, l.source_song_id, u.last_success
"""

# The append stated directly: every existing row, plus each extracted measurement under the next id in
# (payload key, recording, type, copy) order, the payload key being SHA-256 over the key columns and the
# body's SHA-256.
SNAPSHOT_APPEND_SQL = """
WITH lk AS (SELECT DISTINCT * FROM landed_payload
            WHERE (kind = 'track' AND source_id IN (1, 2, 4)) OR (kind = 'track_info' AND source_id = 3)),
ok AS (SELECT * FROM lk WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
       AND json_extract(body, '$.error') IS NULL AND json_extract(body, '$.status') IS NULL),
raw AS (
  SELECT source_id, kind, request_key, fetched_at, body, 1 AS t, json_extract_string(body, '$.rank') AS v FROM ok WHERE source_id = 1
  UNION ALL SELECT source_id, kind, request_key, fetched_at, body, 2, json_extract_string(body, '$.popularity') FROM ok WHERE source_id = 2
  UNION ALL SELECT source_id, kind, request_key, fetched_at, body, 3, json_extract_string(body, '$.track.playcount') FROM ok WHERE source_id = 3
  UNION ALL SELECT source_id, kind, request_key, fetched_at, body, 4, json_extract_string(body, '$.track.listeners') FROM ok WHERE source_id = 3
  UNION ALL SELECT source_id, kind, request_key, fetched_at, body, 5, json_extract_string(body, '$.popularity') FROM ok WHERE source_id = 4),
vals AS (SELECT *, CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS value FROM raw),
complete AS (SELECT source_id, kind, request_key, fetched_at, body FROM vals GROUP BY ALL HAVING count(value) = count(*)),
links AS (SELECT rs.recording_id, rs.source_id, rs.source_song_id, count(*) AS copies
          FROM recording_source rs JOIN source_service s ON s.source_id = rs.source_id GROUP BY ALL),
m AS (SELECT CAST(v.t AS BIGINT) AS pop_measure_type_id, CAST(v.fetched_at AS TIMESTAMP) AS date, v.value, l.recording_id,
             sha256(concat_ws(chr(1), CAST(v.source_id AS VARCHAR), v.kind, v.request_key,
                              CAST(epoch_us(v.fetched_at) AS VARCHAR), sha256(v.body))) AS payload_key,
             unnest(generate_series(1, l.copies)) AS copy
      FROM vals v
      JOIN complete c ON c.source_id = v.source_id AND c.kind = v.kind AND c.request_key = v.request_key
                     AND c.fetched_at = v.fetched_at AND c.body = v.body
      JOIN links l ON l.source_id = v.source_id AND l.source_song_id = v.request_key)
SELECT popularity_measure_id, pop_measure_type_id, date, value, recording_id FROM popularity_measure
UNION ALL
SELECT (SELECT max(popularity_measure_id) FROM popularity_measure)
       + row_number() OVER (ORDER BY payload_key, recording_id, pop_measure_type_id, copy),
       pop_measure_type_id, date, value, recording_id
FROM m
"""

# The fact with every extracted measurement, whose new ids don't matter.
_GROWN_FACT_SQL = f"""
WITH fact AS (SELECT pop_measure_type_id, date, value, recording_id FROM popularity_measure
              UNION ALL SELECT * FROM ({SNAPSHOT_EXTRACT_SQL}))"""

POPULARITY_TOTALS_SQL = f"""{_GROWN_FACT_SQL}
SELECT recording_id, pop_measure_type_id, count(*) AS readings, count(value) AS valued, avg(value) AS avg_value,
       min(date) AS first_date, first(value ORDER BY date, value DESC NULLS LAST) FILTER (date IS NOT NULL) AS first_value,
       max(date) AS last_date, first(value ORDER BY date DESC, value DESC NULLS LAST) FILTER (date IS NOT NULL) AS last_value
FROM fact GROUP BY recording_id, pop_measure_type_id
"""

# Every day is far below the size of one file here.
SNAPSHOT_STORE_COMPACTION_SQL = f"""{_GROWN_FACT_SQL}
SELECT CAST(date AS DATE) AS pop_date, count(*) AS measurements, count(*) - count(value) AS empty_values,
       count(DISTINCT recording_id) AS recordings, 1 AS files
FROM fact GROUP BY 1
"""

SNAPSHOT_REPORT_SQL = f"""{_GROWN_FACT_SQL},
labels AS (SELECT t.pop_measure_type_id AS t, t.type_name, s.name FROM pop_measure_type t JOIN source_service s USING (source_id)),
today AS (
  SELECT f.*, s.title, l.type_name, l.name FROM fact f
  JOIN recording r USING (recording_id) JOIN song s USING (song_id) JOIN composer c ON c.composer_id = s.composer_id
  JOIN labels l ON l.t = f.pop_measure_type_id
  WHERE CAST(f.date AS DATE) = (SELECT max(CAST(date AS DATE)) FROM fact)
    AND f.recording_id IN (SELECT recording_id FROM recording_performer JOIN performer USING (performer_id))),
boards AS (
  SELECT 'top_composers' AS report, f.pop_measure_type_id, c.composer_id AS id, c.composer_name AS label, round(avg(f.value)) AS value
  FROM fact f JOIN recording r USING (recording_id) JOIN song s USING (song_id) JOIN composer c ON c.composer_id = s.composer_id
  GROUP BY ALL HAVING count(DISTINCT s.song_id) > 1
  UNION ALL
  SELECT 'top_performers', f.pop_measure_type_id, p.performer_id, p.performer_name, round(avg(f.value))
  FROM fact f JOIN recording r USING (recording_id) JOIN recording_performer USING (recording_id) JOIN performer p USING (performer_id)
  GROUP BY ALL HAVING count(DISTINCT f.recording_id) > 1),
ranked AS (
  SELECT 'top_recordings' AS report, pop_measure_type_id, type_name, name, recording_id AS id, title AS label, CAST(value AS DOUBLE) AS value,
         row_number() OVER (PARTITION BY pop_measure_type_id ORDER BY value DESC NULLS LAST, recording_id, date) AS position FROM today
  UNION ALL
  SELECT 'bottom_recordings', pop_measure_type_id, type_name, name, recording_id, title, value,
         row_number() OVER (PARTITION BY pop_measure_type_id ORDER BY value NULLS FIRST, recording_id, date) FROM today
  UNION ALL
  SELECT report, pop_measure_type_id, type_name, name, id, label, value,
         row_number() OVER (PARTITION BY report, pop_measure_type_id ORDER BY value DESC NULLS LAST, id)
  FROM boards LEFT JOIN labels ON t = pop_measure_type_id)
SELECT report, pop_measure_type_id, type_name AS measure_type, name AS service_name, position, id AS entity_id, label, value
FROM ranked WHERE position <= 10
"""
