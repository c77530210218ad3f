"""Tests for the physical plan properties that determine job scalability."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from talekin import runtime
from talekin.operators import corpus, upserts
from talekin.operators.lookups import join_on_skewed_key, lookup_join
from talekin.plans.recommenders import semantic_recommender
from talekin.queries import intake, model, raw_zone
from talekin.schemas import RAW_WRITE_SCHEMA
from talekin.sources.export import ExportReader
from talekin.sources.raw_zone import RawZone
from talekin.sources.tables import Tables
from tests.building import NOW, WEEK_AGO, make_df, write

# Lower the thresholds so a small table behaves like a skewed table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        intake.run_counts,
        intake.search_page,
        raw_zone.raw_lookup,
        model.summary_tfidf,
    ],
)
def test_query_avoids_python_udfs_and_cross_joins(spark, export_folder, plan_of, query):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        plan_of(query(spark, export_folder)),
    )


@pytest.mark.parametrize("query", [raw_zone.latest_per_work, intake.shape_record])
def test_latest_per_work_applies_window_group_limit_before_shuffle(
    spark, export_folder, plan_of, query
):
    plan = plan_of(query(spark, export_folder))
    assert re.search(
        r"Exchange hashpartitioning\(work_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_listings_prune_body_column_and_push_down_prefix_filter(
    spark, export_folder, plan_of
):
    plan = plan_of(raw_zone.raw_manifest(spark, export_folder))
    assert "body" not in plan and "StringStartsWith(object_key,works/)" in plan
    assert not re.search(
        "body|summary", plan_of(intake.capped_intake(spark, export_folder))
    )


def test_incremental_read_prunes_older_date_partitions(spark, tmp_path, plan_of):
    zone = RawZone(spark, str(tmp_path))
    zone.add_batch(make_df(spark, RAW_WRITE_SCHEMA, [write(1)]), NOW)
    assert re.search(
        r"PartitionFilters: \[[^]]*write_date#\d+ >= 2026-02-22",
        plan_of(zone.read(after=WEEK_AGO)),
    )


def test_search_with_few_seeds_shuffles_only_top_n_candidates(
    spark, export_folder, plan_of
):
    reader = ExportReader(spark, export_folder)
    plan = plan_of(
        semantic_recommender(reader.read("work_vectors")).matches(
            reader.read("shelf_works")
        )
    )
    assert (
        plan.count("Exchange") == 1
        and plan.index("Exchange") < plan.index("MapInArrow")
        and "title" not in plan
    )


def test_small_seed_id_filter_is_pushed_down(spark, export_folder, plan_of):
    reader = ExportReader(spark, export_folder)
    seeds_df = semantic_recommender(reader.read("work_vectors")).seeds(
        reader.read("shelf_works")
    )
    assert "PushedFilters: [In(work_id" in plan_of(seeds_df)


def test_small_batch_id_filter_is_pushed_down_to_works_and_links(
    spark, export_folder, plan_of
):
    filtered_tables = corpus.filter_by_work_ids(
        ExportReader(spark, export_folder).tables(),
        spark.range(3).toDF("work_id"),
        count=3,
    )
    assert all(
        "In(work_id" in plan_of(df)
        for df in (filtered_tables.works, filtered_tables.work_tags)
    )


def test_raw_lookup_ranks_only_requested_works(spark, export_folder, plan_of):
    plan = plan_of(raw_zone.raw_lookup(spark, export_folder))
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")


def test_dry_run_scans_raw_zone_once_and_reuses_catalog_flags(
    spark, export_folder, plan_of
):
    plan = plan_of(intake.run_counts(spark, export_folder))
    assert (
        plan.count("FileScan parquet [object_key") == 1 and "relationships" not in plan
    )


def test_id_assignment_reads_only_key_columns(spark, export_folder, plan_of):
    works_df = ExportReader(spark, export_folder).read("works")
    assert "summary" not in plan_of(upserts.assign_work_ids(works_df, works_df, NOW))


def test_collect_if_small_enforces_row_and_byte_limits(spark):
    df = spark.range(10).selectExpr("id", "repeat('x', 100) AS text")
    assert (
        runtime.collect_if_small(df, 10).sort_by("id").to_pylist()
        == df.toArrow().to_pylist()
    )
    assert runtime.collect_if_small(df.where("id < 0"), 10).column_names == [
        "id",
        "text",
    ]
    assert (
        runtime.collect_if_small(df, 9) is None
        and runtime.collect_if_small(df, 10, max_bytes=999) is None
    )


def test_lookup_join_with_small_batch_does_not_shuffle_table(spark, plan_of):
    plan = plan_of(
        lookup_join(
            spark.range(10),
            spark.range(10**12).selectExpr("id", "id * 2 AS value"),
            "id",
        )
    )
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n.*Project.*\n.*Range \(0, 1000000000000", plan
    )


def test_joins_split_skewed_partitions(spark, configure, monkeypatch, plan_of):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_TAG_BYTES", 0)
    links_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS work_id", "IF(id % 3 = 0, 0, id) AS tag_id"
    )
    tables = Tables(
        links_df.select("work_id"),
        spark.range(30_000).selectExpr("id", "string(id) AS name"),
        links_df,
    )
    for joined_df in (
        corpus.with_tags(tables),
        join_on_skewed_key(links_df, links_df.groupBy("tag_id").count(), "tag_id"),
    ):
        assert joined_df.toArrow().num_rows == 30_000
        assert "skew=true" in plan_of(joined_df)


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in runtime.materialize(session.range(3)).inputFiles()
    )


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    def write_intermediate_table() -> Path:
        return Path(urlparse(runtime.materialize(spark.range(1)).inputFiles()[0]).path)

    preexisting_path = write_intermediate_table()
    with runtime.releasing_steps():
        job_paths = [
            write_intermediate_table(),
            *runtime.run_concurrently(spark, write_intermediate_table),
        ]
        with runtime.keeping_steps():
            retained_path = write_intermediate_table()
        assert all(path.exists() for path in job_paths)
    assert (
        preexisting_path.exists()
        and retained_path.exists()
        and not any(path.exists() for path in job_paths)
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_folder(cluster_session, "step")
