"""Popularity over time: current readings, daily series, first-to-last change per recording, and the
mean change per composer or performer, with the largest movers per measure.

Every change is computed in one pass over the fact grouped by (recording, type): the first and last
readings come from ``min``/``max`` of a (date, id, value) struct, which combines map-side, so a
recording holding a large share of the fact never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.catalog import Catalog

MEASURE_TYPES = (1, 2, 3, 4, 5)


def _reading() -> Column:
    return F.struct("date", "popularity_measure_id", "value")


def current_popularity(fact: DataFrame) -> DataFrame:
    """Latest dated reading per (recording, type), by date then id, with the number of dated readings."""
    latest = F.max(_reading())
    return (
        fact.filter(F.col("date").isNotNull())
        .groupBy("recording_id", "pop_measure_type_id")
        .agg(latest.alias("_last"), F.count(F.lit(1)).alias("readings"))
        .select("recording_id", "pop_measure_type_id", F.col("_last.date").alias("date"),
                F.col("_last.value").alias("value"), "readings")
    )


def measurement_daily_series(fact: DataFrame) -> DataFrame:
    """One point per (recording, type, calendar day): readings, the day's last value and its maximum."""
    return (
        fact.filter(F.col("date").isNotNull())
        .groupBy("recording_id", "pop_measure_type_id", F.to_date("date").alias("pop_date"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max(_reading()).alias("_last"), F.max("value").alias("max_value"))
        .select("recording_id", "pop_measure_type_id", "pop_date", "readings",
                F.col("_last.value").alias("last_value"), "max_value")
    )


def single_id_links(recording_source: DataFrame) -> DataFrame:
    """(recording, source) pairs whose links on that source hold exactly one distinct external id."""
    return (
        recording_source.groupBy("recording_id", "source_id")
        .agg(F.count_distinct("source_song_id").alias("_ids"))
        .filter(F.col("_ids") == 1)
        .select("recording_id", "source_id")
    )


def _endpoints(fact: DataFrame, measure: int | None) -> DataFrame:
    rows = fact.filter(F.col("date").isNotNull())
    if measure is not None:
        rows = rows.filter(F.col("pop_measure_type_id") == F.lit(measure))
    return rows.groupBy("pop_measure_type_id", "recording_id").agg(
        F.min(_reading()).alias("_first"), F.max(_reading()).alias("_last")
    )


def recording_change_all(fact: DataFrame, recording_source: DataFrame, measure: int | None = None) -> DataFrame:
    """Per (type, recording, single-id source): first and last reading time and value, and the change
    ``(last - first) / last * 100`` (null when the last value is 0 or either value is null)."""
    ends = _endpoints(fact, measure)
    start = F.col("_first.value")
    end = F.col("_last.value")
    change = F.try_divide((end - start).cast("double"), end.cast("double")) * F.lit(100.0)
    return ends.join(single_id_links(recording_source), "recording_id").select(
        "pop_measure_type_id", "recording_id", "source_id",
        F.col("_first.date").alias("min_date"), F.col("_last.date").alias("max_date"),
        start.alias("starting_value"), end.alias("ending_value"),
        F.when(end != 0, change).cast("double").alias("pct_change"),
    )


def unambiguous_series(fact: DataFrame, recording_source: DataFrame, measure: int) -> DataFrame:
    """First and last reading time of measure ``measure`` per recording, once per linked source on which
    the recording has exactly one external id (any source counts, not only the measure's own)."""
    return recording_change_all(fact, recording_source, measure).select(
        "pop_measure_type_id", "recording_id", "source_id", "min_date", "max_date"
    )


def recording_change(fact: DataFrame, recording_source: DataFrame, measure: int) -> DataFrame:
    return recording_change_all(fact, recording_source, measure)


def _entity_change(changes: DataFrame, entity: DataFrame, entity_id: str, entity_name: str) -> DataFrame:
    return (
        changes.join(entity, "recording_id")
        .groupBy("pop_measure_type_id", entity_id, entity_name)
        .agg(F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"),
             F.avg("pct_change").alias("avg_change"), F.count(F.lit(1)).alias("num_recordings"))
        .withColumnRenamed("pop_measure_type_id", "pop_measure_type")
    )


def _composer_of_recording(cat: Catalog) -> DataFrame:
    return (
        cat.recording.select("recording_id", "song_id")
        .join(cat.song.select("song_id", "composer_id"), "song_id")
        .join(cat.composer.select("composer_id", "composer_name"), "composer_id")
        .select("recording_id", "composer_id", "composer_name")
    )


def _performer_of_recording(cat: Catalog) -> DataFrame:
    return (
        cat.recording_performer.select("recording_id", "performer_id")
        .join(cat.performer.select("performer_id", "performer_name"), "performer_id")
    )


CHANGE_COLUMNS = ["pop_measure_type", "{id}", "{name}", "min_date", "max_date", "avg_change", "num_recordings"]


def _cols(entity_id: str, entity_name: str) -> list[str]:
    return [c.format(id=entity_id, name=entity_name) for c in CHANGE_COLUMNS]


def composer_change(cat: Catalog, measure: int | None, ordered: bool = True) -> DataFrame:
    """Mean change of each composer's recordings on ``measure`` (all measures when None); a recording
    counts once per qualifying source, null changes are counted but not averaged."""
    changes = recording_change_all(cat.popularity_measure, cat.recording_source, measure)
    out = _entity_change(changes, _composer_of_recording(cat), "composer_id", "composer_name").select(
        *_cols("composer_id", "composer_name"))
    return out.orderBy(F.col("avg_change").desc_nulls_last(), "composer_id") if ordered else out


def performer_change(cat: Catalog, measure: int | None, ordered: bool = True) -> DataFrame:
    """Mean change of each performer's recordings on ``measure`` (all measures when None)."""
    changes = recording_change_all(cat.popularity_measure, cat.recording_source, measure)
    out = _entity_change(changes, _performer_of_recording(cat), "performer_id", "performer_name").select(
        *_cols("performer_id", "performer_name"))
    return out.orderBy(F.col("avg_change").desc_nulls_last(), "performer_id") if ordered else out


def change_all_measures(cat: Catalog, entity: str = "composer", ordered: bool = True) -> DataFrame:
    """Composer (or performer) changes for all five measures in one aggregation, complete rows only.
    ``ordered=False`` leaves out the final sort when another step consumes the rows."""
    if entity == "composer":
        df = composer_change(cat, None, ordered=False).withColumnRenamed("composer_id", "entity_id").withColumnRenamed(
            "composer_name", "entity_name")
    elif entity == "performer":
        df = performer_change(cat, None, ordered=False).withColumnRenamed("performer_id", "entity_id").withColumnRenamed(
            "performer_name", "entity_name")
    else:
        raise ValueError(f"entity must be 'composer' or 'performer', not {entity!r}")
    out = df.filter(F.col("pop_measure_type").isin(*MEASURE_TYPES)).dropna(how="any")
    return out.orderBy(F.col("avg_change").desc(), "pop_measure_type", "entity_id") if ordered else out


def top_bottom_movers(changes: DataFrame, n: int = 10) -> DataFrame:
    """Per measure, the n largest rises and the n largest falls; a row in both appears once.

    Rises order by change descending then id ascending; falls use the exact reverse. Each row is paired
    with both directions and ranked within (measure, direction) by a signed key, so one rank filter covers
    both lists: the input is computed once and Spark limits every group to n rows map-side before the
    shuffle, instead of sorting all of a measure's rows in one task.
    """
    direction = F.col("_dir")
    paired = changes.withColumn("_dir", F.explode(F.array(F.lit(1), F.lit(-1))))
    w = Window.partitionBy("pop_measure_type", "_dir").orderBy(
        (-F.col("avg_change") * direction).asc(), (F.col("entity_id") * direction).asc())
    return (
        paired.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n)
        .drop("_r", "_dir")
        .distinct()
        .orderBy("pop_measure_type", F.col("avg_change").desc(), "entity_id")
    )


def popularity_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type: exact count of non-null values and approximate quartiles and 99th percentile.

    ``percentile_approx`` returns values present in the data with a rank error of at most
    ``N / accuracy``; it merges fixed-size sketches map-side.
    """
    qs = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        fact.filter(F.col("value").isNotNull())
        .groupBy("pop_measure_type_id")
        .agg(F.count(F.lit(1)).alias("readings"), qs.alias("_q"))
        .select("pop_measure_type_id", "readings", *[F.col("_q")[i].alias(n) for i, n in
                                                        enumerate(["p25", "p50", "p75", "p99"])])
    )


def daily_measured_recordings(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (type, day): exact readings and a HyperLogLog++ estimate of distinct recordings (never above
    readings). ``rsd`` 0.02 keeps the relative error within 5% at 95% confidence."""
    return (
        fact.filter(F.col("date").isNotNull())
        .groupBy("pop_measure_type_id", F.to_date("date").alias("pop_date"))
        .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("recording_id", rsd).alias("_r"))
        .select("pop_measure_type_id", "pop_date", "readings", F.least("_r", "readings").alias("recordings"))
    )


# Reference SQL (DuckDB). Change queries are written in the relational shape of a join back to the
# first and last reading, independent of the struct min/max used above.
CURRENT_POPULARITY_SQL = """
SELECT recording_id, pop_measure_type_id,
       arg_max_null(date, (date, popularity_measure_id)) AS date,
       arg_max_null(value, (date, popularity_measure_id)) AS value,
       count(*) AS readings
FROM popularity_measure WHERE date IS NOT NULL
GROUP BY recording_id, pop_measure_type_id
"""

MEASUREMENT_DAILY_SERIES_SQL = """
SELECT recording_id, pop_measure_type_id, CAST(date AS DATE) AS pop_date, count(*) AS readings,
       arg_max_null(value, (date, popularity_measure_id)) AS last_value, max(value) AS max_value
FROM popularity_measure WHERE date IS NOT NULL
GROUP BY recording_id, pop_measure_type_id, CAST(date AS DATE)
"""

_RECORDING_CHANGE_SQL = """
WITH r AS (SELECT * FROM popularity_measure WHERE pop_measure_type_id = {t} AND date IS NOT NULL),
firsts AS (SELECT recording_id, min(date) AS min_date, max(date) AS max_date FROM r GROUP BY recording_id),
s AS (SELECT r.recording_id, r.value FROM r JOIN firsts f ON f.recording_id = r.recording_id AND r.date = f.min_date
      QUALIFY row_number() OVER (PARTITION BY r.recording_id ORDER BY r.popularity_measure_id) = 1),
e AS (SELECT r.recording_id, r.value FROM r JOIN firsts f ON f.recording_id = r.recording_id AND r.date = f.max_date
      QUALIFY row_number() OVER (PARTITION BY r.recording_id ORDER BY r.popularity_measure_id DESC) = 1),
links AS (SELECT recording_id, source_id FROM recording_source GROUP BY recording_id, source_id
          HAVING count(DISTINCT source_song_id) = 1)
SELECT CAST({t} AS BIGINT) AS pop_measure_type_id, f.recording_id, l.source_id, f.min_date, f.max_date,
       s.value AS starting_value, e.value AS ending_value,
       CASE WHEN e.value <> 0 THEN CAST(e.value - s.value AS DOUBLE) / e.value * 100 END AS pct_change
FROM firsts f JOIN s ON s.recording_id = f.recording_id JOIN e ON e.recording_id = f.recording_id
JOIN links l ON l.recording_id = f.recording_id
"""


def recording_change_sql(t: int) -> str:
    return _RECORDING_CHANGE_SQL.format(t=t)


def unambiguous_series_sql(t: int) -> str:
    return (f"SELECT pop_measure_type_id, recording_id, source_id, min_date, max_date "
            f"FROM ({recording_change_sql(t)})")


def composer_change_sql(t: int) -> str:
    return f"""
SELECT CAST({t} AS BIGINT) AS pop_measure_type, c.composer_id, c.composer_name, min(x.min_date) AS min_date,
       max(x.max_date) AS max_date, avg(x.pct_change) AS avg_change, count(*) AS num_recordings
FROM ({recording_change_sql(t)}) x
JOIN recording r ON r.recording_id = x.recording_id
JOIN song s ON s.song_id = r.song_id
JOIN composer c ON c.composer_id = s.composer_id
GROUP BY c.composer_id, c.composer_name
"""


def performer_change_sql(t: int) -> str:
    return f"""
SELECT CAST({t} AS BIGINT) AS pop_measure_type, p.performer_id, p.performer_name, min(x.min_date) AS min_date,
       max(x.max_date) AS max_date, avg(x.pct_change) AS avg_change, count(*) AS num_recordings
FROM ({recording_change_sql(t)}) x
JOIN recording_performer rp ON rp.recording_id = x.recording_id
JOIN performer p ON p.performer_id = rp.performer_id
GROUP BY p.performer_id, p.performer_name
"""


CHANGE_ALL_MEASURES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT pop_measure_type, composer_id AS entity_id, composer_name AS entity_name, min_date, max_date, "
    f"avg_change, num_recordings FROM ({composer_change_sql(t)})" for t in MEASURE_TYPES
) + ") WHERE pop_measure_type IS NOT NULL AND entity_id IS NOT NULL AND entity_name IS NOT NULL " \
    "AND min_date IS NOT NULL AND max_date IS NOT NULL AND avg_change IS NOT NULL AND num_recordings IS NOT NULL"

PERFORMER_CHANGE_ALL_MEASURES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT pop_measure_type, performer_id AS entity_id, performer_name AS entity_name, min_date, max_date, "
    f"avg_change, num_recordings FROM ({performer_change_sql(t)})" for t in MEASURE_TYPES
) + ") WHERE pop_measure_type IS NOT NULL AND entity_id IS NOT NULL AND entity_name IS NOT NULL " \
    "AND min_date IS NOT NULL AND max_date IS NOT NULL AND avg_change IS NOT NULL AND num_recordings IS NOT NULL"

_MOVERS_SQL = """
WITH c AS ({changes}),
h AS (SELECT *, row_number() OVER (PARTITION BY pop_measure_type ORDER BY avg_change DESC, entity_id) AS hr,
             row_number() OVER (PARTITION BY pop_measure_type ORDER BY avg_change ASC, entity_id DESC) AS tr FROM c)
SELECT pop_measure_type, entity_id, entity_name, min_date, max_date, avg_change, num_recordings
FROM h WHERE hr <= 10 UNION
SELECT pop_measure_type, entity_id, entity_name, min_date, max_date, avg_change, num_recordings
FROM h WHERE tr <= 10
"""

TOP_BOTTOM_MOVERS_SQL = _MOVERS_SQL.format(changes=CHANGE_ALL_MEASURES_SQL)
PERFORMER_MOVERS_SQL = _MOVERS_SQL.format(changes=PERFORMER_CHANGE_ALL_MEASURES_SQL)
