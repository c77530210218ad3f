"""The weekly pipeline: land, load and embed works."""

import logging
from dataclasses import dataclass
from datetime import UTC
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.encoders import Encoder
from talekin.functions.records import write_id
from talekin.operators import catalog, raw, upserts
from talekin.operators.corpus import with_tags
from talekin.plans.landing import land
from talekin.plans.loading import LoadResult, load_fresh
from talekin.plans.vectors import UpsertResult, embed_corpus, open_vectors
from talekin.plans.workspace import Workspace
from talekin.runtime import materialize
from talekin.schemas import DISPLAY_COLUMNS
from talekin.settings import IntakeSettings, TagRules

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    landed: int
    load: LoadResult


@dataclass(frozen=True)
class RefreshResult(IngestResult):
    embedding: UpsertResult

    def points(self) -> DataFrame:
        """Return each point's payload with its work's tags and `change` type ('vector_only' for orphaned points)."""
        works = upserts.with_change_type(
            with_tags(self.load.tables), self.load.changes
        ).select("work_id", "change", "tags")
        return self.embedding.points.join(works, "work_id", "left").selectExpr(
            "work_id",
            "coalesce(change, 'vector_only') AS change",
            *DISPLAY_COLUMNS,
            "tags",
            "size(vector) AS dimensions"
        )


def ingest(
    sightings: DataFrame, workspace: Workspace, intake: IntakeSettings
) -> IngestResult:
    """Land the intake and load all fresh records, skipping stages that this run has already published."""
    run_id = intake.run_time.astimezone(UTC).isoformat()
    current_version = workspace.tables.create()
    landed_count = land(sightings, workspace.raw_zone, intake)
    if current_version.notes.get("run") == run_id:
        return IngestResult(
            landed_count, LoadResult(current_version, current_version.notes["loaded"])
        )
    return IngestResult(
        landed_count,
        load_fresh(workspace, intake.run_time, intake.fresh_after, run=run_id),
    )


def refresh(
    sightings: DataFrame,
    workspace: Workspace,
    intake: IntakeSettings,
    rules: TagRules,
    encoder: Encoder,
) -> RefreshResult:
    """Ingest, then embed the full corpus. A retry with the same run time resumes after the last completed stage."""
    vector_version = open_vectors(workspace.vectors, encoder.name, encoder.dimensions)
    ingest_result = ingest(sightings, workspace, intake)
    lineage = {
        "run": intake.run_time.astimezone(UTC).isoformat(),
        "tables": ingest_result.load.version.number,
    }
    if vector_version.notes.get("embedded") == lineage:
        embed_result = UpsertResult(vector_version, vector_version.notes["upserted"])
    else:
        embed_result = embed_corpus(
            ingest_result.load.tables,
            rules,
            encoder,
            workspace.vectors,
            embedded=lineage,
        )
    log.info(
        "landed %d, loaded %d, embedded %d",
        ingest_result.landed,
        ingest_result.load.loaded,
        embed_result.upserted,
    )
    return RefreshResult(ingest_result.landed, ingest_result.load, embed_result)


def dry_run(
    sightings: DataFrame, objects: DataFrame, works: DataFrame, intake: IntakeSettings
) -> DataFrame:
    """Return one row of counts for what `refresh` would match, land, load and embed, without writing to any store.

    Each source is reduced to flags per work or rejected write, which are then unioned and aggregated together.
    """
    matches = catalog.with_states(
        catalog.current_works(sightings), objects, intake.pairing, intake.fresh_after
    )
    matches = materialize(matches.select("work_id", "language", "kudos", "state"))
    selected_works = catalog.most_wanted(
        catalog.in_language(matches.where("state != 'fresh'"), intake.language),
        intake.cap,
    )
    is_rejected = F.col("reason").isNotNull()
    writes = raw.parse_writes(objects).where(
        is_rejected | raw.is_fresh(intake.fresh_after)
    )
    writes = writes.withColumn("fault", F.when(is_rejected, write_id()))
    flag_dfs = [
        matches.selectExpr(
            "work_id", "1 AS matched", "int(state != 'fresh') AS candidate"
        ),
        selected_works.selectExpr("work_id", "1 AS landed", "1 AS incoming"),
        writes.selectExpr("work_id", "fault", "int(reason IS NULL) AS incoming"),
        works.selectExpr("work_id", "1 AS stored"),
    ]
    all_flags = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flag_dfs
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("matched", "candidate", "landed", "incoming", "stored")
    )
    counts_per_work = all_flags.groupBy("work_id", "fault").agg(*sums)
    return counts_per_work.selectExpr(
        "count_if(matched > 0) AS matches",
        "count_if(candidate > 0) AS candidates",
        "count_if(landed > 0) AS landed",
        "count(fault) AS rejected",
        "count_if(incoming > 0) AS loaded",
        "count_if(incoming > 0 AND stored = 0) AS inserted",
        "count_if(incoming > 0 AND stored > 0) AS updated",
        "zeroifnull(sum(greatest(stored, least(incoming, 1)))) AS embedded",
    )
