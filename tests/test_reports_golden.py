"""Hand-derived report cases, approximate-aggregate bounds checked by brute force, and storage round trips."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cadenza.catalog import SchemaMismatch, load_catalog, load_table, table_path
from cadenza.operators import trends
from cadenza.sources import catalog_store, seeds
from tests.catalog_builder import make_catalog

D1 = dt.datetime(2022, 1, 1, 6)
D2 = dt.datetime(2022, 1, 2, 6)


def _base(spark, measures, **extra):
    return make_catalog(
        spark,
        composer=[(1, "Comp")],
        song=[(10, 1, "Work", None)],
        recording=[(100, 10, None), (101, 10, None), (102, 10, None), (103, 10, None)],
        performer=[(7, "Perf")],
        recording_performer=[(100, 7), (101, 7), (102, 7), (103, 7)],
        popularity_measure=measures,
        **extra,
    )


def test_change_denominator_is_the_ending_value_and_sources_weigh(spark):
    # r100 50 -> 100, r101 100 -> 50, r102 10 -> 0, r103 a single 7; one link each
    measures = [(1, 2, D1, 50, 100), (2, 2, D2, 100, 100), (3, 2, D1, 100, 101), (4, 2, D2, 50, 101),
                (5, 2, D1, 10, 102), (6, 2, D2, 0, 102), (7, 2, D1, 7, 103)]
    links = [(100, 2, "a"), (101, 2, "b"), (102, 2, "c"), (103, 2, "d")]
    cat = _base(spark, measures, recording_source=links)
    changes = {r.recording_id: r.pct_change for r in trends.recording_change(cat.popularity_measure, cat.recording_source, 2).collect()}
    assert changes == {100: 50.0, 101: -100.0, 102: None, 103: 0.0}
    row = trends.composer_change(cat, 2).first()
    assert round(row.avg_change, 4) == -16.6667 and row.num_recordings == 4

    two_services = _base(spark, measures, recording_source=links + [(100, 1, "z")])
    row = trends.composer_change(two_services, 2).first()
    assert round(row.avg_change, 4) == 0.0 and row.num_recordings == 5

    ambiguous = _base(spark, measures, recording_source=[(100, 2, "a"), (101, 2, "b"), (101, 2, "b2"), (102, 2, "c"), (103, 2, "d")])
    row = trends.composer_change(ambiguous, 2).first()
    assert round(row.avg_change, 4) == 25.0 and row.num_recordings == 3


@pytest.mark.parametrize("rows, kept", [(15, 15), (25, 20)])
def test_movers_take_head_and_tail_once(spark, rows, kept):
    data = [(2, i, f"e{i}", D1, D2, float(i % 7), 1) for i in range(rows)]
    changes = spark.createDataFrame(data, "pop_measure_type bigint, entity_id bigint, entity_name string, "
                                          "min_date timestamp_ntz, max_date timestamp_ntz, avg_change double, num_recordings bigint")
    assert trends.top_bottom_movers(changes, 10).count() == kept


def test_quantiles_are_present_values_within_rank_error(spark, sf001):
    fact = load_catalog(spark, sf001).popularity_measure
    got = {r.pop_measure_type_id: r for r in trends.popularity_value_quantiles(fact).collect()}
    for t, row in got.items():
        values = sorted(r.value for r in fact.filter((F.col("pop_measure_type_id") == t) & F.col("value").isNotNull())
                        .select("value").collect())
        n = len(values)
        assert row.readings == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n, (t, q, v)


def test_daily_recordings_within_five_percent_and_never_above_readings(spark, sf001):
    fact = load_catalog(spark, sf001).popularity_measure
    approx = trends.daily_measured_recordings(fact)
    exact = fact.filter(F.col("date").isNotNull()).groupBy("pop_measure_type_id", F.to_date("date").alias("pop_date")).agg(
        F.count_distinct("recording_id").alias("exact"))
    rows = approx.join(exact, ["pop_measure_type_id", "pop_date"]).collect()
    assert rows and all(r.recordings <= r.readings for r in rows)
    within = sum(abs(r.recordings - r.exact) <= 0.05 * r.exact for r in rows)
    assert within >= 0.95 * len(rows)


def test_seeding_is_idempotent_and_keeps_existing_rows(spark):
    sources = spark.createDataFrame([(2, "Spotify (EU)")], "source_id bigint, name string")
    types = spark.createDataFrame([(9, "custom", 2)], "pop_measure_type_id bigint, type_name string, source_id bigint")
    once = seeds.seed_dimensions(sources, types)
    twice = seeds.seed_dimensions(*once)
    assert sorted(map(tuple, once[0].collect())) == sorted(map(tuple, twice[0].collect()))
    assert sorted(map(tuple, once[1].collect())) == sorted(map(tuple, twice[1].collect()))
    assert dict(map(tuple, once[0].collect()))[2] == "Spotify (EU)" and once[1].count() == 6


def test_load_fails_on_a_column_of_the_wrong_type(spark, scratch):
    path = table_path(scratch, "composer")
    spark.createDataFrame([("1", "A")], "composer_id string, composer_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, "composer")


def test_versioned_write_publishes_all_tables_at_once(spark, tiny, scratch):
    cat = load_catalog(spark, tiny)
    root = f"{scratch}/catalog"
    first = catalog_store.write_catalog(cat, root)
    counts = {r.table_name: r.rows for r in catalog_store.catalog_write_report(cat, root).collect()}
    assert counts == {name: df.count() for name, df in cat.tables().items()}
    assert catalog_store.latest_version(spark, root) == 2
    assert os.path.isdir(f"{first}/popularity_measure") and any(
        d.startswith("pop_date=") for d in os.listdir(f"{first}/popularity_measure"))
    # an unfinished third version (no commit marker) stays invisible to readers
    shutil.copytree(f"{first}/composer", f"{root}/v00000003/composer")
    assert catalog_store.latest_version(spark, root) == 2
    again = catalog_store.read_catalog(spark, root, 1)
    assert again.popularity_measure.count() == cat.popularity_measure.count()
