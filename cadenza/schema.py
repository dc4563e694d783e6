"""Declared schemas of the catalog tables and of the inputs the jobs read.

Tables are never read with schema inference: a stored column whose type differs from the declaration
fails the load (see ``cadenza.catalog.load_table``).
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


COMPOSER = _struct(("composer_id", L, False), ("composer_name", S, False))
PERFORMER = _struct(("performer_id", L, False), ("performer_name", S, False))
SONG = _struct(("song_id", L, False), ("composer_id", L, True), ("title", S, True), ("year", T.IntegerType(), True))
RECORDING = _struct(("recording_id", L, False), ("song_id", L, False), ("recorded_date", T.DateType(), True))
RECORDING_PERFORMER = _struct(("recording_id", L, False), ("performer_id", L, False))
RECORDING_SOURCE = _struct(("recording_id", L, False), ("source_id", L, False), ("source_song_id", S, False))
POPULARITY_MEASURE = _struct(
    ("popularity_measure_id", L, False),
    ("pop_measure_type_id", L, False),
    ("date", T.TimestampNTZType(), True),
    ("value", L, True),
    ("recording_id", L, False),
)
SOURCE_SERVICE = _struct(("source_id", L, False), ("name", S, False))
POP_MEASURE_TYPE = _struct(("pop_measure_type_id", L, False), ("type_name", S, False), ("source_id", L, True))

CATALOG_TABLES: dict[str, T.StructType] = {
    "composer": COMPOSER,
    "performer": PERFORMER,
    "song": SONG,
    "recording": RECORDING,
    "recording_performer": RECORDING_PERFORMER,
    "recording_source": RECORDING_SOURCE,
    "popularity_measure": POPULARITY_MEASURE,
    "source_service": SOURCE_SERVICE,
    "pop_measure_type": POP_MEASURE_TYPE,
}

# Raw service responses as they were fetched; body is one JSON document.
LANDED_PAYLOAD = _struct(
    ("source_id", L, False),
    ("kind", S, False),
    ("request_key", S, False),
    ("fetched_at", T.TimestampType(), False),
    ("body", S, False),
)

# A flattened track search: one row per hit of a query.
SEARCH_RESULTS = _struct(
    ("query", S, False),
    ("hit_rank", T.IntegerType(), False),
    ("track_id", S, False),
    ("artists", T.ArrayType(S), True),
)

INPUT_TABLES: dict[str, T.StructType] = {"landed_payload": LANDED_PAYLOAD, "search_results": SEARCH_RESULTS}

# One staged track: the common shape every service load produces before it is split into tables.
STAGED_TRACK = _struct(
    ("source_id", L, True),
    ("source_song_id", S, True),
    ("title", S, True),
    ("composer_name", S, True),
    ("performers", T.ArrayType(S), True),
    ("recorded_date", T.DateType(), True),
    ("date_precision", S, True),
)
