"""Process a stream of recommendation requests."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.operators.lookups import find_unmatched_rows, join_on_skewed_key
from talekin.operators.requests import validate_requests
from talekin.plans.indexing import SavedIndex
from talekin.plans.recommenders import Recommender
from talekin.runtime import run_concurrently, materialize
from talekin.schemas import MATCH_SCHEMA, REQUEST_SCHEMA
from talekin.sources.store import VersionedStore, TableSpec, Version
from talekin.streaming.runner import process_available_batches

RESPONSE_TABLES = {
    # All received requests; `reason` holds the rejection reason and is null for valid requests.
    "requests": TableSpec(REQUEST_SCHEMA | {"reason": "string"}, key=("request_id",)),
    "answers": TableSpec(
        {"request_id": "bigint", "recommender": "string"} | MATCH_SCHEMA,
        key=("request_id",),
    ),
}

# Each request is searched using the smallest bucket >= its `top_n`; the last bucket covers any `top_n`.
TOP_N_BUCKETS = tuple(50 * 20**exponent for exponent in range(7))

Searcher = Recommender | SavedIndex


def process_requests(
    requests: DataFrame, searchers: Mapping[str, Searcher], root: str
) -> Version:
    """Process each request once with the searcher it names, and return the `answers` and `requests` tables.

    The caller chooses the method: exact search with a recommender or approximate search with a saved index.
    In both cases a response depends only on its request, not on the size or contents of the batch.
    """
    spark = requests.sparkSession
    store = VersionedStore(spark, root, RESPONSE_TABLES)
    ids_by_searcher = {name: searcher.ids for name, searcher in searchers.items()}

    def process_batch(batch: DataFrame) -> None:
        draft = store.latest().edit()
        new_requests = find_unmatched_rows(
            materialize(batch.distinct()), draft.base.read("requests"), "request_id"
        )
        valid_requests = draft.upsert(
            "requests", validate_requests(new_requests, ids_by_searcher)
        ).where("reason IS NULL")
        valid_requests = valid_requests.withColumn("length", _top_n_bucket())

        def process_group(name: str, bucket: int) -> DataFrame:
            group_requests = valid_requests.where(
                (F.col("recommender") == name) & (F.col("length") == bucket)
            )
            return _build_responses(group_requests, searchers[name], bucket)

        if (
            group_keys := valid_requests.select("recommender", "length")
            .distinct()
            .collect()
        ):
            responses = run_concurrently(
                spark, *(partial(process_group, *key) for key in group_keys)
            )
            draft.upsert("answers", reduce(DataFrame.unionByName, responses))
        draft.publish()

    store.create()
    return process_available_batches(requests, store, "requests", process_batch)


def _top_n_bucket() -> Column:
    return F.array_min(
        F.filter(F.lit(list(TOP_N_BUCKETS)), lambda bucket: bucket >= F.col("top_n"))
    )


def _build_responses(
    requests: DataFrame, searcher: Searcher, max_top_n: int
) -> DataFrame:
    """Search once per seed work and return the first `top_n` matches for each request."""
    requests = requests.withColumnRenamed("work_id", "seed_id")
    top_n_by_seed = requests.groupBy("seed_id").agg(F.max("top_n").alias("top_n"))
    seeds = materialize(
        searcher.seeds(requests.selectExpr("seed_id AS work_id")).join(
            top_n_by_seed, "seed_id"
        )
    )
    return join_on_skewed_key(
        requests, searcher.nearest(seeds, max_top_n).drop("top_n"), "seed_id"
    ).where("rank <= top_n")
