"""Report jobs over a catalog folder: rankings, leaderboards, histories and changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.catalog import load_catalog, load_table, table_path
from cadenza.operators import growth, quality, rankings, standings, trends
from cadenza.session import job_output_dir
from cadenza.sources import catalog_store, seeds

# Parameters of the standing reports. Leaderboards require more than one song or recording and keep
# ten places; single-measure change reports default to the first measure type; the title history
# follows one work whose title carries double quotes.
MINIMUM_SONGS = 1
MINIMUM_RECORDINGS = 1
TOP_N = 10
DEFAULT_MEASURE = 1
HISTORY_TITLE = 'Rhapsody: No. 7. "The harvest is gathered" from Part II'
SLICE_SERVICE = "last.fm"


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    return catalog_store.catalog_load_report(spark, root)


def seed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    sources, types = seeds.seed_dimensions(
        load_table(spark, table_path(root, "source_service"), "source_service"),
        load_table(spark, table_path(root, "pop_measure_type"), "pop_measure_type"),
    )
    return seeds.measure_types_with_service(sources, types)


def latest_snapshot_date(spark: SparkSession, root: str) -> DataFrame:
    return rankings.latest_snapshot_date(load_catalog(spark, root).popularity_measure)


def performer_credits(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    return rankings.performer_credits(cat.recording_performer, cat.performer)


def top_recordings(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_recordings(load_catalog(spark, root), TOP_N)


def bottom_recordings(spark: SparkSession, root: str) -> DataFrame:
    return rankings.bottom_recordings(load_catalog(spark, root), TOP_N)


def report_slice(spark: SparkSession, root: str) -> DataFrame:
    return rankings.report_slice(top_recordings(spark, root), SLICE_SERVICE)


def top_composers(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_composers(load_catalog(spark, root), MINIMUM_SONGS, TOP_N)


def top_performers(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_performers(load_catalog(spark, root), MINIMUM_RECORDINGS, TOP_N)


def song_history(spark: SparkSession, root: str) -> DataFrame:
    return rankings.song_history(load_catalog(spark, root), HISTORY_TITLE)


def title_histories(spark: SparkSession, root: str) -> DataFrame:
    """Daily history of every title on every measure."""
    return rankings.title_histories(load_catalog(spark, root))


def cross_service_standing(spark: SparkSession, root: str) -> DataFrame:
    """Each recording's standing on the services, to find music that is popular on one of them only."""
    return standings.cross_service_standing(load_catalog(spark, root))


def monthly_composer_chart(spark: SparkSession, root: str) -> DataFrame:
    """Composers ranked month by month on each measure, with last month's position."""
    return standings.monthly_composer_chart(load_catalog(spark, root), MINIMUM_SONGS)


def seasonal_titles(spark: SparkSession, root: str) -> DataFrame:
    """Pieces that become more popular in the same month every year, as holiday music does."""
    return growth.seasonal_titles(load_catalog(spark, root))


def weekly_listening_growth(spark: SparkSession, root: str) -> DataFrame:
    """How much new listening each composer gains week by week, which ever-growing counts hide."""
    return growth.weekly_listening_growth(load_catalog(spark, root))


def current_popularity(spark: SparkSession, root: str) -> DataFrame:
    return trends.current_popularity(load_catalog(spark, root).popularity_measure)


def measurement_daily_series(spark: SparkSession, root: str) -> DataFrame:
    return trends.measurement_daily_series(load_catalog(spark, root).popularity_measure)


def unambiguous_series(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    return trends.unambiguous_series(cat.popularity_measure, cat.recording_source, DEFAULT_MEASURE)


def recording_change(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root)
    return trends.recording_change(cat.popularity_measure, cat.recording_source, DEFAULT_MEASURE)


def composer_change(spark: SparkSession, root: str) -> DataFrame:
    return trends.composer_change(load_catalog(spark, root), DEFAULT_MEASURE)


def performer_change(spark: SparkSession, root: str) -> DataFrame:
    return trends.performer_change(load_catalog(spark, root), DEFAULT_MEASURE)


def change_all_measures(spark: SparkSession, root: str) -> DataFrame:
    return trends.change_all_measures(load_catalog(spark, root), "composer")


def top_bottom_movers(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_bottom_movers(trends.change_all_measures(load_catalog(spark, root), "composer", ordered=False), TOP_N)


def popularity_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return trends.popularity_value_quantiles(load_catalog(spark, root).popularity_measure)


def daily_measured_recordings(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_measured_recordings(load_catalog(spark, root).popularity_measure)


def catalog_orphans(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per reference check, failing rows and ids; the failing rows are written to ``quarantine_dir``."""
    check = quality.catalog_orphans(load_catalog(spark, root))
    check.quarantine.write.mode("errorifexists").parquet(quarantine_dir or job_output_dir(spark, "orphans"))
    return check.report


def performer_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per measure, the performers with the largest rise and the largest fall in popularity."""
    return trends.top_bottom_movers(trends.change_all_measures(load_catalog(spark, root), "performer", ordered=False), TOP_N)


def performer_change_all_measures(spark: SparkSession, root: str) -> DataFrame:
    """Performer popularity changes for all five measures, complete rows only, sorted by change."""
    return trends.change_all_measures(load_catalog(spark, root), "performer")


def popularity_reports(spark: SparkSession, root: str) -> DataFrame:
    """The notebook's report set in one long table: report name, measure label and a JSON row.

    Each report keeps its own columns inside ``row`` (as JSON), so the set can be stored, filtered per
    report and charted without a schema per report. ``title_histories`` follows every title by day;
    ``song_history`` adds the single readings of one work.
    """
    cat = load_catalog(spark, root)
    types = cat.pop_measure_type.select(F.col("pop_measure_type_id").alias("_t"), "type_name")

    def labelled(df: DataFrame, type_col: str = "pop_measure_type_id") -> DataFrame:
        """The measure's name, or its number if the lookup has none."""
        return df.join(types, F.col(type_col) == F.col("_t"), "left").withColumn(
            "_m", F.coalesce("type_name", F.col(type_col).cast("string"))).drop("_t", "type_name")

    parts = {
        "top_recordings": rankings.top_recordings(cat, TOP_N).withColumnRenamed("measure_type", "_m"),
        "bottom_recordings": rankings.bottom_recordings(cat, TOP_N).withColumnRenamed("measure_type", "_m"),
        "top_composers": labelled(rankings.top_composers(cat, MINIMUM_SONGS, TOP_N)),
        "top_performers": labelled(rankings.top_performers(cat, MINIMUM_RECORDINGS, TOP_N)),
        "song_history": labelled(rankings.song_history(cat, HISTORY_TITLE)),
        "title_histories": rankings.title_histories(cat).withColumnRenamed("measure_type", "_m"),
        "composer_movers": labelled(trends.top_bottom_movers(trends.change_all_measures(cat, "composer", False), TOP_N), "pop_measure_type"),
        "performer_movers": labelled(trends.top_bottom_movers(trends.change_all_measures(cat, "performer", False), TOP_N), "pop_measure_type"),
    }
    framed = [
        df.select(F.lit(name).alias("report"), F.col("_m").alias("measure"),
                  F.to_json(F.struct(*[c for c in df.columns if c != "_m"])).alias("row"))
        for name, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, framed)
