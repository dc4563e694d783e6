"""Landed service responses: declared schemas per (service, kind), parsing and drop reasons.

Each landed row holds one JSON document in ``body``. It is parsed once with the schema declared for its
service and kind (never inferred). Numbers the services may quote (ranks, popularity, play counts) are
declared as strings and validated later. A row is dropped, with a reason, when its body is not a JSON
object ('unparsable': empty, truncated, an array or a scalar), carries a top-level ``error`` or
``status`` member ('error'), or is a page with nothing on it ('empty').
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEEZER, SPOTIFY, LASTFM, TIDAL = 1, 2, 3, 4

S, L = T.StringType(), T.LongType()


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_ARTISTS = T.ArrayType(_s(("name", S)))
_IDS = _s(("data", T.ArrayType(_s(("id", L)))))

# Fields read from each payload kind, keyed by (source_id, kind).
SCHEMAS: dict[tuple[int, str], T.StructType] = {
    (SPOTIFY, "user_playlists"): _s(("offset", L), ("next", S), ("items", T.ArrayType(_s(("uri", S), ("name", S))))),
    (SPOTIFY, "playlist_items"): _s(("items", T.ArrayType(_s(("track", _s(("id", S))))))),
    (SPOTIFY, "track"): _s(("id", S), ("name", S), ("popularity", S), ("artists", _ARTISTS),
                           ("album", _s(("release_date", S), ("release_date_precision", S)))),
    (DEEZER, "chart"): _s(("tracks", _IDS), ("albums", _IDS)),
    (DEEZER, "album"): _s(("tracks", _IDS)),
    (DEEZER, "track"): _s(("id", L), ("title", S), ("release_date", S), ("rank", S), ("artist", _s(("name", S)))),
    (LASTFM, "tag_page"): _s(("tracks", _s(("@attr", _s(("page", S), ("totalPages", S))),
                                          ("track", T.ArrayType(_s(("name", S), ("mbid", S), ("artist", _s(("name", S))))))))),
    (LASTFM, "track_info"): _s(("track", _s(("name", S), ("mbid", S), ("playcount", S), ("listeners", S)))),
    (TIDAL, "playlist_tracks"): _s(("items", T.ArrayType(_s(("id", L), ("name", S), ("popularity", S), ("artists", _ARTISTS),
                                                            ("album", _s(("release_date", S))))))),
    (TIDAL, "track"): _s(("id", L), ("name", S), ("popularity", S), ("artists", _ARTISTS), ("album", _s(("release_date", S)))),
}

# The lists that decide whether a page is empty.
ENVELOPE = _s(
    ("items", T.ArrayType(S)), ("tracks", _s(("track", T.ArrayType(S)), ("data", T.ArrayType(S)))),
    ("albums", _s(("data", T.ArrayType(S)))),
)


def schema_for(source_id: int, kind: str) -> T.StructType:
    return SCHEMAS[(source_id, kind)]


def parse_body(source_id: int, kind: str) -> Column:
    """The body parsed under its kind's declared schema (fields that do not fit become null)."""
    return F.from_json(F.col("body"), schema_for(source_id, kind))


PAGES = ("user_playlists", "playlist_items", "playlist_tracks", "tag_page", "album", "chart")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for a row, and only if it is asked for.

    Spark works out a value that a filter names more than once before the filter's other conditions, so for every row of the table.
    """
    return F.get(F.transform(F.array(value), use), 0)


def _is_one_object() -> Column:
    """Whether the body is one JSON object and nothing else.

    The parser ignores what follows the first complete value. So the body goes into a list, before an object with a
    number that no body can foresee, and both must come back. Members of the body aren't read.
    """
    def both(end: Column) -> Column:
        listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(', {"end": '), end.cast("string"), F.lit("}]")),
                             T.ArrayType(_s(("end", L))), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
        return _once(listed, lambda x: (F.size(x) == 2) & x[0].isNotNull() & (x[1]["end"] == end))

    return F.coalesce(_once(F.xxhash64("body"), both), F.lit(False))


def _has_error() -> Column:
    """Whether there is a top-level error or status member, whatever its value, null included. Keys are only read from
    bodies that hold such a word, or an escape that may spell it."""
    words = F.col("body").rlike(r"error|status|\\u")
    return F.when(words, F.arrays_overlap(F.json_object_keys("body"), F.array(F.lit("error"), F.lit("status")))).otherwise(F.lit(False))


def _is_empty_page() -> Column:
    kind = F.col("kind")

    def empty(c: Column) -> Column:
        return F.coalesce(F.size(c) == 0, F.lit(True))

    return _once(F.from_json(F.col("body"), ENVELOPE), lambda env: (
        F.when(kind == "tag_page", empty(env["tracks"]["track"])).when(kind == "album", empty(env["tracks"]["data"]))
        .when(kind == "chart", empty(env["tracks"]["data"]) & empty(env["albums"]["data"])).otherwise(empty(env["items"]))
    ))


def problem() -> Column:
    """Why a landed body cannot be used: 'unparsable' (not a JSON object), 'error' (a top-level error or
    status member), 'empty' (a page of its kind with nothing on it), or null when it is usable."""
    return (
        F.when(~_is_one_object(), F.lit("unparsable"))
        .when(_has_error(), F.lit("error"))
        .when(~F.col("kind").isin(*PAGES), F.lit(None))
        .when(_is_empty_page(), F.lit("empty"))
    )


def parsed(landed: DataFrame, source_id: int, kind: str) -> DataFrame:
    """Rows of one (service, kind) with ``doc`` (the parsed body) and ``problem`` (drop reason or null).

    The service and kind predicates reach the Parquet scan.
    """
    rows = landed.filter((F.col("source_id") == F.lit(source_id)) & (F.col("kind") == F.lit(kind)))
    return rows.withColumn("doc", parse_body(source_id, kind)).withColumn("problem", problem())


def usable(df: DataFrame) -> DataFrame:
    """Rows whose body is a JSON object without an error member (empty pages included)."""
    return df.filter(F.coalesce("problem", F.lit("empty")) == "empty")


def latest_per_key(df: DataFrame, source_id: int, kind: str, key: str = "request_key") -> DataFrame:
    """Per ``key``, the row with the latest ``fetched_at``; ties go to the smaller body. Combined map-side; only the
    body travels, and those that remain are parsed again."""
    pick = F.min(F.struct((-F.unix_micros("fetched_at")).alias("_age"), F.col("body"), F.col("fetched_at")))
    return df.groupBy(key).agg(pick.alias("_p")).select(
        key, F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.body").alias("body")).withColumn("doc", parse_body(source_id, kind))


def payload_scan(landed: DataFrame) -> DataFrame:
    """Distinct landed rows whose body is a usable, non-empty JSON object; columns unchanged."""
    return landed.distinct().withColumn("_reason", problem()).filter(
        F.col("_reason").isNull()).drop("_reason")


def payload_scan_report(landed: DataFrame) -> DataFrame:
    """Rows dropped by reason: 'duplicate' (identical redelivered copies), 'unparsable', 'error', 'empty'."""
    # Bodies are judged where they lie and grouped by their hash, so none is shuffled.
    judged = landed.select("source_id", "kind", "request_key", "fetched_at", F.sha2("body", 256).alias("_sha"), problem().alias("_why"))
    copies = judged.groupBy("source_id", "kind", "request_key", "fetched_at", "_sha").agg(F.count(F.lit(1)).alias("_n"), F.first("_why").alias("_why"))
    reasons = copies.select(
        F.explode(F.array(
            F.struct(F.lit("duplicate").alias("reason"), (F.col("_n") - 1).alias("rows")),
            F.struct(F.col("_why").alias("reason"), F.lit(1).cast("long").alias("rows")),
        )).alias("_x")).select("_x.*")
    return reasons.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.sum("rows").alias("rows")).filter(
        F.col("rows") > 0)


# Reference SQL (DuckDB): a body is kept when it is valid JSON, an object, without a top-level error or
# status member, and not an empty page of its kind.
PAYLOAD_SCAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_payload),
j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM d)
SELECT source_id, kind, request_key, fetched_at, body FROM j
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
  AND json_extract(doc, '$.error') IS NULL AND json_extract(doc, '$.status') IS NULL
  AND NOT (kind IN ('user_playlists', 'playlist_items', 'playlist_tracks')
           AND coalesce(json_array_length(doc, '$.items'), 0) = 0)
  AND NOT (kind = 'tag_page' AND coalesce(json_array_length(doc, '$.tracks.track'), 0) = 0)
  AND NOT (kind = 'album' AND coalesce(json_array_length(doc, '$.tracks.data'), 0) = 0)
  AND NOT (kind = 'chart' AND coalesce(json_array_length(doc, '$.tracks.data'), 0) = 0
           AND coalesce(json_array_length(doc, '$.albums.data'), 0) = 0)
"""

# Reference SQL (DuckDB): dropped rows by reason, counting identical copies beyond the first as duplicates.
PAYLOAD_SCAN_REPORT_SQL = """
WITH c AS (SELECT source_id, kind, request_key, fetched_at, body, count(*) AS n FROM landed_payload GROUP BY ALL),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM c),
r AS (SELECT CASE
        WHEN vb IS NULL OR json_type(vb) <> 'OBJECT' THEN 'unparsable'
        WHEN json_extract(vb, '$.error') IS NOT NULL OR json_extract(vb, '$.status') IS NOT NULL THEN 'error'
        WHEN kind IN ('user_playlists', 'playlist_items', 'playlist_tracks') AND coalesce(json_array_length(vb, '$.items'), 0) = 0
          THEN 'empty'
        WHEN kind = 'tag_page' AND coalesce(json_array_length(vb, '$.tracks.track'), 0) = 0 THEN 'empty'
        WHEN kind = 'album' AND coalesce(json_array_length(vb, '$.tracks.data'), 0) = 0 THEN 'empty'
        WHEN kind = 'chart' AND coalesce(json_array_length(vb, '$.tracks.data'), 0) = 0
             AND coalesce(json_array_length(vb, '$.albums.data'), 0) = 0 THEN 'empty' END AS reason
      FROM v)
SELECT 'duplicate' AS reason, CAST(sum(n - 1) AS BIGINT) AS rows FROM c HAVING sum(n - 1) > 0
UNION ALL
SELECT reason, count(*) FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
