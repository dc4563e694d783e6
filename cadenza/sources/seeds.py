"""The fixed lookups: streaming services and the popularity measures each one reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schema import POP_MEASURE_TYPE, SOURCE_SERVICE

# Streaming services, as (source_id, name).
SOURCES = [(1, "Deezer"), (2, "Spotify"), (3, "last.fm"), (4, "tidal")]

# Popularity measures, as (pop_measure_type_id, type_name, source_id). Higher is always more popular.
MEASURE_TYPES = [
    (1, "deezer_rank", 1),
    (2, "spotify_popularity", 2),
    (3, "lastfm_playcount", 3),
    (4, "lastfm_listeners", 3),
    (5, "tidal_popularity", 4),
]


def seed_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return spark.createDataFrame(SOURCES, SOURCE_SERVICE), spark.createDataFrame(MEASURE_TYPES, POP_MEASURE_TYPE)


def seed_dimensions(source_service: DataFrame, pop_measure_type: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the seed rows whose id is missing; existing rows are kept as they are. Idempotent."""
    seed_sources, seed_types = seed_tables(source_service.sparkSession)
    sources = source_service.unionByName(seed_sources.join(source_service, "source_id", "left_anti"))
    types = pop_measure_type.unionByName(
        seed_types.join(pop_measure_type.select("pop_measure_type_id"), "pop_measure_type_id", "left_anti")
    )
    return sources, types


def measure_types_with_service(source_service: DataFrame, pop_measure_type: DataFrame) -> DataFrame:
    """Measure types with the name of their service (null when the type has none)."""
    return pop_measure_type.join(
        source_service.select("source_id", F.col("name").alias("source_name")), "source_id", "left"
    ).select("pop_measure_type_id", "type_name", "source_id", "source_name")


SEED_DIMENSIONS_SQL = """
WITH s AS (
  SELECT * FROM source_service
  UNION ALL
  SELECT * FROM (VALUES (1, 'Deezer'), (2, 'Spotify'), (3, 'last.fm'), (4, 'tidal')) v(source_id, name)
  WHERE source_id NOT IN (SELECT source_id FROM source_service)),
t AS (
  SELECT * FROM pop_measure_type
  UNION ALL
  SELECT * FROM (VALUES (1, 'deezer_rank', 1), (2, 'spotify_popularity', 2), (3, 'lastfm_playcount', 3),
                        (4, 'lastfm_listeners', 3), (5, 'tidal_popularity', 4)) v(pop_measure_type_id, type_name, source_id)
  WHERE pop_measure_type_id NOT IN (SELECT pop_measure_type_id FROM pop_measure_type))
SELECT t.pop_measure_type_id, t.type_name, t.source_id, s.name AS source_name
FROM t LEFT JOIN s ON s.source_id = t.source_id
"""
