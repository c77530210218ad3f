"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to its highest-scoring shard. A score depends only on the key, shard ID and shard weight, so
adding a shard or raising its weight only moves records into that shard, and removing one only moves its own records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.llm.frames import hash_to_uniform
from talekin.operators.ordering import add_global_row_number

ShardWeights = Mapping[int, float]


def equal_shard_weights(n_shards: int) -> ShardWeights:
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: ShardWeights) -> Column:
    """Return the shard ID for a key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so integer type width has no effect. All null keys map to the same shard.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    shard_ids = F.lit(list(weights)).cast("array<int>")
    shard_weights = F.lit([float(weight) for weight in weights.values()])

    def score_shard(shard_id: Column, weight: Column) -> Column:
        return F.struct(
            (-weight / F.log(hash_to_uniform(key.cast("string"), shard_id))).alias(
                "bid"
            ),
            shard_id.alias("shard"),
        )

    return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_slots(
    df: DataFrame, weights: ShardWeights, key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based row number within the shard, ordered by key.

    Rows with the same key, including duplicates, get consecutive slots in the same shard; null keys sort first.
    Existing `shard` and `slot` columns are replaced and all others are preserved. Empty input gives empty output.
    Rows are numbered across range partitions, so a shard is never forced through a single task.
    """
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), weights)).drop("slot")
    # Break ties on the row hash so that a skewed key can be split across range partitions.
    tiebreaker = F.xxhash64(F.struct("*").cast("string"))
    packed_df = sharded_df.select(
        "shard",
        F.col(key).alias("key"),
        tiebreaker.alias("tie"),
        F.struct("*").alias("record"),
    )
    ranked_df = add_global_row_number(packed_df, ["shard", "key", "tie"])
    offsets_df = ranked_df.groupBy("shard").agg(F.min("rank").alias("first"))
    return ranked_df.join(F.broadcast(offsets_df), "shard").selectExpr(
        "record.*", "rank - first AS slot"
    )


def find_shard_moves(
    df: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that change shards under the new weights, with their `shard` and `new_shard`."""
    assignments_df = df.withColumns(
        {
            "shard": shard_for_key(F.col(key), old_weights),
            "new_shard": shard_for_key(F.col(key), new_weights),
        }
    )
    return assignments_df.where("shard != new_shard")


def write_shards(
    df: DataFrame, weights: ShardWeights, path: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new directory as Parquet, partitioned by shard. Large shards are split across tasks."""
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), weights))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
