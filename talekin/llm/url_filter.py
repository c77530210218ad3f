"""Allow and block rules for URLs, applied by a sort-merge range join.

`www.example.com/en/` has the sort key `com.example.www#/en/`. A rule covers the interval of keys prefixed by its
own key, so any two intervals are nested or disjoint. A page has one probe key for each parent domain that a rule
could match. Rules and pages are range-partitioned and sorted together; a single sweep then finds the innermost
rule covering each key. Neither side is broadcast, and a task holds at most one stack of nested rules.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")

# Partition boundaries are sampled keys truncated to this length. Sampling only affects load balancing.
BOUNDARY_PREFIX_BYTES = 200
SAMPLED_KEYS_PER_RANGE = 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`. Empty if there is none."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the winning `rule` and `verdict` for each row of `pages` (`page_id`, `url`).

    A row of `rules` (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the
    page's path. The longest rule wins; ties go to the deeper host, then to `block`. Unmatched pages get a null
    rule and the `default` verdict, as do null or malformed URLs, whose host and path are empty.
    Rules without a host or a known verdict are ignored, and a null path is treated as empty. Duplicate pages
    and null ids are preserved, other columns are not read, and either table may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    intervals = _build_rule_intervals(rules)
    depths = sorted(row.depth for row in intervals.select("depth").distinct().collect())
    probes = _build_probe_keys(pages, depths or [1])
    matches = _range_partition_and_sort(intervals, probes).mapInArrow(
        _sweep_intervals,
        probes.drop("key").schema.add("rule", "string").add("verdict", "string"),
    )

    priority = F.when(
        F.col("rule").isNotNull(),
        F.struct(F.length("rule"), "depth", "verdict", "rule"),
    )
    best_matches = matches.groupBy("page_id", "host", "path").agg(
        F.max(priority).alias("best"), F.count_if("leads").alias("rows")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    with_duplicates = best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return with_duplicates.select("page_id", "host", "path", "best.rule", verdict)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host_labels(host_col: str) -> Column:
    return F.reverse(F.split(host_col, r"\."))


def _build_sort_key(labels: Column, path_col: str) -> Column:
    return (
        F.concat(F.array_join(labels, "."), F.lit("#"), path_col)
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    normalized = valid_rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    labels = _reverse_host_labels("host")
    rule = F.concat("host", "path").alias("rule")
    return normalized.select(
        _build_sort_key(labels, "path"), F.size(labels).alias("depth"), rule, "verdict"
    ).distinct()


def _build_probe_keys(pages: DataFrame, depths: list[int]) -> DataFrame:
    """Build a probe key per page and rule depth (host label count). `leads` flags each page's primary probe."""
    url = F.col("url").cast("string")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    probes = parsed.withColumn("labels", _reverse_host_labels("host")).withColumn(
        "depth", F.explode(F.lit(depths))
    )
    probes = probes.withColumn("leads", F.col("depth") == depths[0]).where(
        "leads OR depth <= size(labels)"
    )
    return probes.select(
        _build_sort_key(F.slice("labels", 1, F.col("depth")), "path"),
        *parsed.columns,
        "depth",
        "leads",
    )


def _range_partition_and_sort(intervals: DataFrame, probes: DataFrame) -> DataFrame:
    """Range-partition the probes, replicate rules to all partitions they overlap, and sort by key, rules first."""
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_prefix = F.substring("key", 1, BOUNDARY_PREFIX_BYTES)
    keys = intervals.select(key_prefix).union(probes.select(key_prefix))
    fraction = min(1.0, SAMPLED_KEYS_PER_RANGE * n_partitions / max(keys.count(), 1))
    sampled = np.sort(keys.sample(fraction, seed=0).toArrow()[0].to_numpy())
    boundaries = (
        sampled[np.arange(1, n_partitions) * len(sampled) // n_partitions]
        if len(sampled)
        else sampled
    )

    @F.arrow_udf("first bigint, last bigint")
    def find_partition_span(lower_keys: pa.Array, upper_keys: pa.Array) -> pa.Array:
        first = np.searchsorted(
            boundaries, lower_keys.to_numpy(zero_copy_only=False), "left"
        )
        last = np.searchsorted(
            boundaries, upper_keys.to_numpy(zero_copy_only=False), "right"
        )
        return pa.StructArray.from_arrays([first, last], ["first", "last"])

    # A hot key appears as several consecutive boundaries, so its pages are salted across those partitions.
    salted_partition = F.expr(
        "reach.first + pmod(xxhash64(page_id, host, path), reach.last - reach.first + 1)"
    )
    assigned_probes = probes.withColumn(
        "reach", find_partition_span(key_prefix, key_prefix)
    ).withColumn("range", salted_partition)
    rule_spans = intervals.withColumn(
        "reach", find_partition_span(key_prefix, F.concat(key_prefix, F.lit(b"\xff")))
    )
    replicated_rules = rule_spans.withColumn(
        "range", F.explode(F.sequence("reach.first", "reach.last"))
    )
    combined = assigned_probes.unionByName(
        replicated_rules, allowMissingColumns=True
    ).drop("reach")
    partitioned = combined.repartitionById(
        n_partitions, F.col("range").cast("int")
    ).drop("range")
    return partitioned.sortWithinPartitions("key", F.asc_nulls_last("verdict"))


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each probe with its innermost matching rule. Unmatched probes are kept only if they are primary."""
    rule_stack: list[tuple[bytes, str | None, str | None]] = [(b"", None, None)]
    for batch in batches:
        indices, rules, verdicts = [], [], []
        events = zip(
            *(batch[name].to_pylist() for name in ("key", "rule", "verdict", "leads"))
        )
        for index, (key, rule, verdict, is_primary) in enumerate(events):
            while not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is not None:
                rule_stack.append((key, rule, verdict))
            elif is_primary or len(rule_stack) > 1:
                indices.append(index)
                rules.append(rule_stack[-1][1])
                verdicts.append(rule_stack[-1][2])
        probes = batch.drop_columns(["key", "rule", "verdict"]).take(
            pa.array(indices, pa.int64())
        )
        with_rule = probes.append_column("rule", pa.array(rules, pa.string()))
        yield with_rule.append_column("verdict", pa.array(verdicts, pa.string()))
