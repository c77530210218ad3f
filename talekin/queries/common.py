"""Shared query helpers: the export's run settings and scratch workspaces initialized from an export."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.functions.encoders import Encoder, create_encoder
from talekin.operators import raw
from talekin.plans.loading import LoadResult, load_fresh
from talekin.plans.training import LexicalModel, train
from talekin.plans.vectors import open_vectors
from talekin.plans.workspace import Workspace
from talekin.runtime import create_scratch_folder
from talekin.settings import IntakeSettings, ModelSettings
from talekin.sources.export import ExportReader
from talekin.sources.tables import Tables

WEEKLY_RUN = IntakeSettings(
    run_time=datetime(2026, 3, 1, tzinfo=UTC),
    pairing="Ilvane Korrowick/Teodrin Vashmere",
)

STORED_TABLES = Tables._fields

# Spark config key for the folder containing an exported sentence model.
SENTENCE_MODEL_SETTING = "spark.talekin.sentenceModel"


def get_session_encoder(spark: SparkSession) -> Encoder:
    return create_encoder(spark.conf.get(SENTENCE_MODEL_SETTING, None))


def create_scratch_workspace(
    export: ExportReader, *table_names: str, stand_in: Encoder | None = None
) -> Workspace:
    """Create a scratch workspace containing only the given export tables, which are read in place.

    The export's vectors were produced by an external encoder that is not available here. A run that adds
    vectors must pass a substitute encoder as `stand_in`.
    """
    history_path = export.path("raw_objects") if "raw_objects" in table_names else None
    workspace = Workspace.under(
        export.spark, create_scratch_folder(export.spark, "workspace"), history_path
    )
    if table_paths := {
        name: export.path(name) for name in STORED_TABLES if name in table_names
    }:
        workspace.tables.create(table_paths)
    if "work_vectors" in table_names:
        substitute_names = [stand_in.name] if stand_in else []
        open_vectors(
            workspace.vectors,
            existing=export.path("work_vectors"),
            stand_ins=substitute_names,
        )
    return workspace


def get_fresh_records(export: ExportReader) -> DataFrame:
    """Return the input records for this week's load."""
    return raw.get_current_records(export.read("raw_objects"), WEEKLY_RUN.fresh_after)


def run_weekly_load(export: ExportReader) -> LoadResult:
    return load_fresh(
        create_scratch_workspace(export, "raw_objects", *STORED_TABLES),
        WEEKLY_RUN.run_time,
        WEEKLY_RUN.fresh_after,
    )


def get_model_settings(export: ExportReader) -> ModelSettings:
    return ModelSettings(export.tag_rules())


def train_scratch_model(export: ExportReader) -> LexicalModel:
    return train(
        export.tables(),
        create_scratch_folder(export.spark, "model"),
        get_model_settings(export),
    )


def get_most_liked_id(df: DataFrame) -> int | None:
    """Return the ID of the work with the most kudos, or None if the DataFrame is empty."""
    top_row = (
        df.orderBy(F.desc_nulls_last("kudos"), "work_id").select("work_id").first()
    )
    return None if top_row is None else top_row.work_id
