"""Standings: a recording's place on services whose scales are unrelated, and composers' places month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.running import total_before
from cadenza.operators.rankings import rounded_mean
from cadenza.operators.trends import current_popularity
from cadenza.session import spread

# Measure types in the order of their columns, and the service that each belongs to. last.fm has two.
STANDINGS = {1: "deezer_rank", 2: "spotify_popularity", 3: "lastfm_playcount", 4: "lastfm_listeners", 5: "tidal_popularity"}
SERVICES = ((1,), (2,), (3, 4), (5,))


def value_standings(current: DataFrame) -> DataFrame:
    """Per measure type and value: the share of the type's recordings whose value is smaller.

    Recordings are counted by value first. Equal values so share a standing, and the running total goes over distinct
    values only.
    """
    counts = current.groupBy("pop_measure_type_id", "value").agg(F.count(F.lit(1)).alias("_n"))
    below = total_before(counts, ["pop_measure_type_id"], [F.col("value")], F.col("_n"), "_below")
    totals = counts.groupBy("pop_measure_type_id").agg(F.sum("_n").alias("_all"))
    return below.join(totals, "pop_measure_type_id").select(
        "pop_measure_type_id", "value", (F.col("_below") / F.col("_all")).alias("standing"))


def cross_service_standing(cat: Catalog) -> DataFrame:
    """Recordings with a current value on two services or more: their standing in each measure and its ``spread``.

    A standing is the share of all recordings of a measure with a smaller value, so scales don't matter.
    """
    current = current_popularity(cat.popularity_measure).where(
        F.col("value").isNotNull() & F.col("pop_measure_type_id").isin(*STANDINGS)).select("recording_id", "pop_measure_type_id", "value")
    placed = current.join(value_standings(current), ["pop_measure_type_id", "value"])
    wide = placed.groupBy("recording_id").agg(
        *[F.max(F.when(F.col("pop_measure_type_id") == t, F.col("standing"))).alias(name) for t, name in STANDINGS.items()])
    known = [F.coalesce(*[F.col(STANDINGS[t]) for t in types]).isNotNull().cast("int") for types in SERVICES]
    columns = [F.col(c) for c in STANDINGS.values()]
    titles = cat.recording.select("recording_id", "song_id").join(cat.song.select("song_id", "title"), "song_id", "left")
    return (
        wide.where(sum(known[1:], known[0]) >= 2)
        .join(titles.select("recording_id", "title"), "recording_id", "left")
        .select("recording_id", "title", *columns, (F.greatest(*columns) - F.least(*columns)).alias("spread"))
    )


def monthly_means(cat: Catalog) -> DataFrame:
    """Rounded mean and number of measured songs of each composer by month and measure.

    Readings are summed by recording and month before they meet the catalog.
    """
    month = F.trunc(F.col("date").cast("date"), "month").alias("month")
    sums = cat.popularity_measure.where(F.col("date").isNotNull()).groupBy("recording_id", "pop_measure_type_id", month).agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("_sum"), F.count("value").alias("_cnt"))
    works = cat.recording.select("recording_id", "song_id").join(cat.song.select("song_id", "composer_id"), "song_id").join(
        cat.composer.select("composer_id"), "composer_id", "left_semi")
    by_song = spread(sums, "recording_id").join(works, "recording_id").groupBy("month", "pop_measure_type_id", "composer_id", "song_id").agg(
        F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    return (
        by_song.groupBy("month", "pop_measure_type_id", "composer_id")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"), F.count(F.lit(1)).alias("num_songs"))
        .join(cat.composer.select("composer_id", "composer_name").distinct(), "composer_id")
        .withColumn("avg_popularity", rounded_mean())
    )


def monthly_composer_chart(cat: Catalog, minimum_songs: int = 1) -> DataFrame:
    """Composers with more than ``minimum_songs`` measured songs, ranked by month and measure by their rounded mean.

    ``previous_position`` is the place in the calendar month directly before, null if the composer had none.
    """
    ranked = monthly_means(cat).where(F.col("num_songs") > minimum_songs)
    order = [F.col("avg_popularity").desc_nulls_last(), F.col("composer_id")]
    placed = total_before(ranked, ["month", "pop_measure_type_id"], order, F.lit(1), "_above").withColumn(
        "position", (F.col("_above") + 1).cast("int"))
    history = Window.partitionBy("composer_id", "pop_measure_type_id").orderBy("month")
    last_month = F.lag("month").over(history) == F.add_months("month", -1)
    return placed.select(
        "month", "pop_measure_type_id", "position", "composer_id", "composer_name", "avg_popularity", "num_songs",
        F.when(last_month, F.lag("position").over(history)).alias("previous_position"))


# Reference SQL (DuckDB).
CROSS_SERVICE_STANDING_SQL = """
WITH latest AS (
  SELECT recording_id, pop_measure_type_id, value FROM popularity_measure WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY recording_id, pop_measure_type_id ORDER BY date DESC, popularity_measure_id DESC) = 1),
s AS (SELECT recording_id, pop_measure_type_id AS t,
             (rank() OVER (PARTITION BY pop_measure_type_id ORDER BY value) - 1)
             / count(*) OVER (PARTITION BY pop_measure_type_id) AS standing
      FROM latest WHERE value IS NOT NULL AND pop_measure_type_id BETWEEN 1 AND 5),
w AS (SELECT recording_id, max(standing) FILTER (t = 1) AS deezer_rank, max(standing) FILTER (t = 2) AS spotify_popularity,
             max(standing) FILTER (t = 3) AS lastfm_playcount, max(standing) FILTER (t = 4) AS lastfm_listeners,
             max(standing) FILTER (t = 5) AS tidal_popularity, max(standing) - min(standing) AS spread
      FROM s GROUP BY recording_id HAVING count(DISTINCT CASE t WHEN 4 THEN 3 ELSE t END) >= 2)
SELECT w.recording_id, song.title, deezer_rank, spotify_popularity, lastfm_playcount, lastfm_listeners, tidal_popularity, spread
FROM w LEFT JOIN recording r ON r.recording_id = w.recording_id LEFT JOIN song ON song.song_id = r.song_id
"""

MONTHLY_COMPOSER_CHART_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', m.date) AS DATE) AS month, m.pop_measure_type_id, c.composer_id, c.composer_name,
         round(avg(m.value)) AS avg_popularity, count(DISTINCT s.song_id) AS num_songs
  FROM popularity_measure m JOIN recording r USING (recording_id) JOIN song s USING (song_id)
  JOIN composer c ON c.composer_id = s.composer_id
  WHERE m.date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT s.song_id) > 1),
p AS (SELECT *, row_number() OVER (PARTITION BY month, pop_measure_type_id
                                   ORDER BY avg_popularity DESC NULLS LAST, composer_id) AS position FROM g)
SELECT p.month, p.pop_measure_type_id, p.position, p.composer_id, p.composer_name, p.avg_popularity, p.num_songs,
       q.position AS previous_position
FROM p LEFT JOIN p q ON q.composer_id = p.composer_id AND q.pop_measure_type_id = p.pop_measure_type_id
                    AND q.month = p.month - INTERVAL 1 MONTH
"""
