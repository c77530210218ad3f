"""Join helpers for inputs of very different sizes and for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.runtime import estimate_size_bytes, materialize

MAX_KEYS_IN_FILTER = 1_000
MAX_BROADCAST_KEY_BYTES = 4 << 20


def lookup_join(
    batch: DataFrame, table: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Left join or left anti join a batch to a table, first filtering the table to the batch's keys.

    Spark cannot broadcast the left side of these joins and would shuffle the whole table. It can
    broadcast the keys for a semi join, and does so whenever the batch is small enough.
    """
    return batch.join(
        table.join(batch.select(join_key), join_key, "left_semi"), join_key, how
    )


def semi_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `table` that match the given integer keys.

    Any additional columns in `keys` must be functionally dependent on the first, such as a partition number.
    Small key sets are pushed down as an IN filter, so the scan can prune partitions, files and pages.
    """
    keys = keys.dropna().distinct()
    key_rows = keys.take(MAX_KEYS_IN_FILTER + 1)
    if len(key_rows) > MAX_KEYS_IN_FILTER:
        return table.join(keys, keys.columns, "left_semi")
    predicates = (
        f"`{name}` IN ({', '.join(map(str, set(values)))})"
        for name, values in zip(keys.columns, zip(*key_rows))
    )
    return table.where(" AND ".join(predicates) or "false")


def find_unmatched_rows(batch: DataFrame, table: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of `batch` whose join key is not in `table`."""
    return lookup_join(batch, table.select(join_key), join_key, "left_anti")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match none of `keys`. Small key sets are broadcast to avoid shuffling wide rows."""
    can_broadcast = estimate_size_bytes(keys) <= MAX_BROADCAST_KEY_BYTES
    return df.join(
        F.broadcast(keys) if can_broadcast else keys, keys.columns, "left_anti"
    )


def join_on_skewed_key(
    df: DataFrame, aggregated: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate on a potentially skewed key.

    Adaptive query execution only splits a hot key across tasks if neither side is aggregated in the
    join's own stage. Materialising the aggregate first enables that, or a broadcast join if it is small.
    """
    return df.join(materialize(aggregated), join_key, how)
