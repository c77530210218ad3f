"""Match newly ingested works that are not yet in the model against the works that readers follow."""

from pyspark.sql import DataFrame

from talekin.functions.measures import LexicalSimilarity
from talekin.functions.vectors import rounded_score_desc
from talekin.operators import raw
from talekin.operators.features import MATRIX
from talekin.operators.lookups import find_unmatched_rows
from talekin.operators.ordering import top_per_group
from talekin.operators.recommendations import get_known_seeds
from talekin.operators.search import TopNSearch
from talekin.plans.training import LexicalModel
from talekin.runtime import materialize
from talekin.schemas import MATCH_SCHEMA
from talekin.settings import TOP_N
from talekin.sources.store import VersionedStore, TableSpec, Version
from talekin.streaming.runner import process_available_batches

MATCH_TABLES = {
    "candidates": TableSpec(
        MATRIX | {"last_modified": "timestamp", "body": "string"}, key=("work_id",)
    ),
    "matches": TableSpec(MATCH_SCHEMA),
}


def match_new_works(
    objects_df: DataFrame,
    model: LexicalModel,
    followed_df: DataFrame,
    root: str,
    top_n: int = TOP_N,
) -> DataFrame:
    """Update and return each followed work's top matches among ingested works that are not in the model.

    The state under `root` is tied to one model and one `top_n`; use a new root after retraining.
    """
    store = VersionedStore(objects_df.sparkSession, root, MATCH_TABLES)
    search = TopNSearch(LexicalSimilarity(), top_n)
    match_config = {"model": model.version.folders["matrix"][0], "top_n": top_n}
    if store.create(**match_config).notes != match_config:
        raise ValueError(f"{root} holds matches under another model or top_n")
    seeds_df = materialize(
        get_known_seeds(followed_df, model.matrix, LexicalSimilarity())
    )

    def process_batch(batch_df: DataFrame) -> None:
        draft = store.latest().edit()
        new_works_df = find_unmatched_rows(
            materialize(raw.get_current_records(batch_df)), model.display, "work_id"
        )
        updates_df = materialize(
            raw.filter_newer_writes(new_works_df, draft.base.read("candidates"))
        )
        features_df = model.transform(updates_df).join(
            updates_df.select("work_id", *raw.WRITE_ORDER), "work_id"
        )
        draft.replace(
            "matches",
            _rerank(
                search, seeds_df, draft.base, draft.upsert("candidates", features_df)
            ),
        )
        draft.publish()

    return process_available_batches(objects_df, store, "matches", process_batch).read(
        "matches"
    )


def _rerank(
    search: TopNSearch,
    seeds_df: DataFrame,
    base_version: Version,
    updates_df: DataFrame,
) -> DataFrame:
    """Merge new and updated candidates into each seed's top matches.

    Existing candidates are rescored only for seeds that have no matches yet, or that have a match
    which was updated and may now score lower than a previously excluded work.
    """
    previous_matches_df = base_version.read("matches")
    stale_seeds_df = previous_matches_df.join(
        updates_df, "work_id", "left_semi"
    ).select("seed_id")
    retained_df = previous_matches_df.join(stale_seeds_df, "seed_id", "left_anti")
    scored_df = retained_df.unionByName(search.exact(seeds_df, updates_df))
    if base_version.folders.get("candidates"):
        unchanged_df = base_version.read("candidates").join(
            updates_df, "work_id", "left_anti"
        )
        scored_df = scored_df.unionByName(
            search.exact(
                seeds_df.join(retained_df, "seed_id", "left_anti"), unchanged_df
            )
        )
    return top_per_group(
        scored_df,
        ["seed_id"],
        [rounded_score_desc("similarity"), "work_id"],
        search.top_n,
    )
