"""Maintenance queries for a live archive: erasing works, switching encoders and serving works by id."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.functions.records import write_id
from talekin.operators import audits, raw
from talekin.plans import erasure, loading, vectors
from talekin.plans.serving import Entries
from talekin.plans.training import LexicalModel
from talekin.queries.common import (
    WEEKLY_RUN,
    STORED_TABLES,
    get_model_settings,
    get_session_encoder,
    create_scratch_workspace,
)
from talekin.runtime import create_scratch_folder, spread
from talekin.schemas import DISPLAY_COLUMNS
from talekin.settings import FEATURE_BLOCKS
from talekin.sources.export import ExportReader
from talekin.sources.tables import Tables


def _left_join_all(works_df: DataFrame, *detail_dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df, "work_id", "left"), detail_dfs, works_df)


def _union_work_ids(*dfs: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, (df.select("work_id") for df in dfs))
        .dropna()
        .distinct()
    )


def erase_works(spark: SparkSession, folder: str) -> DataFrame:
    """Erase taken-down works from all stores and report what remains in each store for every original work.

    A work deleted only from the tables could still be recommended from its vector or reloaded from its raw record.
    """
    export = ExportReader(spark, folder)
    model_root = create_scratch_folder(spark, "model")
    workspace = create_scratch_workspace(
        export, "raw_objects", "work_vectors", *STORED_TABLES
    )
    takedowns_df = export.read("takedowns")
    erasure.erase(takedowns_df, workspace, model_root, get_model_settings(export))

    work_id_col = raw.resolve_work_id().alias("work_id")
    tables = Tables.of(workspace.tables.latest())
    raw_writes_df = (
        spread(workspace.raw_zone.read()).select(work_id_col, write_id()).distinct()
    )
    feature_count_col = (
        sum(F.size(block) for block in FEATURE_BLOCKS).cast("bigint").alias("features")
    )
    audit_df = _left_join_all(
        _union_work_ids(
            spread(export.read("raw_objects")).select(work_id_col),
            export.read("works"),
            export.read("work_vectors"),
        ),
        _union_work_ids(takedowns_df).withColumn("erased", F.lit(True)),
        raw_writes_df.groupBy("work_id").agg(F.count("*").alias("raw_rows")),
        tables.works.selectExpr("work_id", "true AS stored"),
        tables.work_tags.groupBy("work_id").agg(
            F.count_distinct("tag_id").alias("links")
        ),
        workspace.vectors.latest()
        .read("points")
        .selectExpr("work_id", "true AS has_point"),
        LexicalModel.load(spark, model_root).matrix.select(
            "work_id", feature_count_col
        ),
    )
    return audit_df.fillna(False).fillna(0)


def prune_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vector table after deleting taken-down works to exclude them from semantic search."""
    export = ExportReader(spark, folder)
    vector_store = create_scratch_workspace(export, "work_vectors").vectors
    vectors.prune(export.read("takedowns"), vector_store)
    return (
        vector_store.latest()
        .read("points")
        .select("work_id", "vector", *DISPLAY_COLUMNS)
    )


def load_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply takedowns, drop unused tags, run the weekly load, and return the old and new id of every work and tag.

    A deleted row gets a new id when it is reinserted, so a replayed takedown cannot delete the wrong row.
    """
    export = ExportReader(spark, folder)
    workspace = create_scratch_workspace(export, "raw_objects", *STORED_TABLES)
    loading.take_down(export.read("takedowns"), workspace.tables)
    loading.drop_unused_tags(workspace.tables)
    return audits.audit_id_changes(
        export.tables(),
        loading.load_fresh(
            workspace, WEEKLY_RUN.run_time, WEEKLY_RUN.fresh_after
        ).tables,
    )


def switch_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the vector table to the session's encoder, try the old encoder's updates, and report each work's outcome.

    The updates are rejected because vectors from different encoders are not comparable.
    """
    export = ExportReader(spark, folder)
    vector_store = create_scratch_workspace(export, "work_vectors").vectors
    updates_df = export.read("vector_updates")
    vectors.switch_encoder(
        export.tables(),
        export.tag_rules(),
        replace(get_session_encoder(spark), name="next"),
        vector_store,
    )
    try:
        vectors.apply_updates(updates_df, vector_store)
        rejected_df = updates_df.limit(0)
    except vectors.EncoderMismatchError:
        rejected_df = updates_df

    snapshot = vector_store.latest()
    outcomes_df = _left_join_all(
        _union_work_ids(export.read("works"), export.read("work_vectors"), updates_df),
        export.read("work_vectors").selectExpr("work_id", "true AS had_point"),
        snapshot.read("points").withColumn("encoder", F.lit(snapshot.notes["encoder"])),
        rejected_df.groupBy("work_id").agg(
            F.count_distinct("update_id").alias("refused")
        ),
    )
    change_expr = "IF(encoder IS NULL, IF(had_point, 'dropped', 'absent'), IF(had_point, 'reencoded', 'added')) AS change"
    return outcomes_df.selectExpr(
        "work_id",
        change_expr,
        "encoder",
        "text",
        "vector",
        *DISPLAY_COLUMNS,
        "zeroifnull(refused) AS refused"
    )


def serve_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every work's raw record, tags and vector for lookup by id, then fetch the requested works."""
    export = ExportReader(spark, folder)
    root = create_scratch_folder(spark, "entries")
    Entries.publish(
        export.read("raw_objects"), export.tables(), export.read("work_vectors"), root
    )
    return Entries.load(spark, root).fetch(export.read("work_requests"))
