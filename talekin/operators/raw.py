"""Parsing the raw zone's writes and resolving them to current records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talekin.functions.records import (
    PARSED_RECORD_SCHEMA,
    WORKS_PREFIX,
    has_invalid_field,
    id_from_key,
    parse_json_object,
    record_fields_sql,
    write_id,
)
from talekin.functions.text import bind_once
from talekin.operators.lookups import lookup_join
from talekin.operators.ordering import first_per_group
from talekin.operators.upserts import has_tags
from talekin.runtime import spread
from talekin.schemas import RAW_WRITE_SCHEMA, RECORD_SCHEMA

# Of two writes of a work the later one counts, and at the same instant the one with the greater body.
WRITE_ORDER = ("last_modified", "body")

REJECTION_REASONS = ("bad_key", "bad_json", "no_work_id", "bad_value")


def filter_works_prefix(objects: DataFrame) -> DataFrame:
    return objects.select(*RAW_WRITE_SCHEMA).where(
        F.col("object_key").startswith(WORKS_PREFIX)
    )


def is_fresh(fresh_after: datetime) -> Column:
    return F.col("last_modified") > fresh_after


def build_manifest(objects: DataFrame, fresh_after: datetime) -> DataFrame:
    """One row per key under the works prefix. Bodies are not read."""
    listing = (
        filter_works_prefix(objects)
        .select("object_key", "last_modified")
        .distinct()
        .groupBy("object_key")
        .agg(
            F.max("last_modified").alias("last_modified"),
            F.count("*").alias("write_times"),
        )
    )
    return listing.select(
        "object_key",
        id_from_key("object_key").alias("work_id"),
        "last_modified",
        "write_times",
        is_fresh(fresh_after).alias("fresh"),
    )


def parse_writes(objects: DataFrame) -> DataFrame:
    """Each write under the works prefix with its typed record fields, or with the `reason` it is rejected.

    Repeated rows stay, so this needs no shuffle and works on streams. No body can stop the job.
    """
    body = F.col("body")
    # Coming out of a generator, the record is not parsed again for each filter on it.
    record = F.explode(F.array(parse_json_object(body, PARSED_RECORD_SCHEMA))).alias(
        "record"
    )
    # Only a body that fails is parsed a second time, leniently, to tell why.
    why_unparsed = bind_once(
        parse_json_object(body, {"work_id": "string"}),
        lambda it: F.when(it.isNull(), "bad_json")
        .when(it.work_id.isNull(), "no_work_id")
        .otherwise("bad_value"),
    )
    reason = (
        F.when(id_from_key("object_key").isNull(), "bad_key")
        .when(F.col("record").isNull(), why_unparsed)
        .when(F.col("record.work_id").isNull(), "no_work_id")
        .when(has_invalid_field("record"), "bad_value")
    )
    parsed = (
        spread(filter_works_prefix(objects))
        .select("*", record)
        .withColumn("reason", reason)
    )
    return parsed.selectExpr(*RAW_WRITE_SCHEMA, *record_fields_sql("record"), "reason")


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NULL").drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Each rejected write once, with its reason."""
    return (
        parsed.where("reason IS NOT NULL")
        .select(*RAW_WRITE_SCHEMA, "reason")
        .distinct()
    )


def get_latest_per_work(writes: DataFrame, *apart: str) -> DataFrame:
    """The write that counts for each work, whole: its nulls are not filled from older writes."""
    return first_per_group(
        writes,
        ["work_id", *apart],
        [F.desc(name) for name in (*WRITE_ORDER, "object_key")],
    )


def get_latest_and_rejected(parsed: DataFrame) -> DataFrame:
    """From one pass: each work's latest valid write, without its body, and each rejected write once."""
    is_rejected = F.col("reason").isNotNull()
    settled = get_latest_per_work(
        parsed.withColumn("rejection", F.when(is_rejected, write_id())), "rejection"
    )
    return settled.drop("rejection").withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )


def resolve_work_id() -> Column:
    """The work that a raw row belongs to, even a rejected one: that which its body names, or else its key."""
    return F.coalesce(
        parse_json_object(F.col("body"), {"work_id": "bigint"})["work_id"],
        id_from_key("object_key"),
    )


def get_current_records(
    objects: DataFrame, fresh_after: datetime | None = None
) -> DataFrame:
    """Each work's latest valid write; with `fresh_after`, older writes are not even parsed."""
    considered = objects.where(is_fresh(fresh_after)) if fresh_after else objects
    return get_latest_per_work(valid(parse_writes(considered)))


def filter_newer_writes(writes: DataFrame, applied: DataFrame) -> DataFrame:
    """The writes, one per work, that come after the write already applied to that work."""
    before = applied.select("work_id", F.struct(*WRITE_ORDER).alias("applied"))
    is_newer = F.col("applied").isNull() | (F.struct(*WRITE_ORDER) > F.col("applied"))
    return lookup_join(writes, before, "work_id").where(is_newer).drop("applied")


def get_effective_writes(writes: DataFrame, applied: DataFrame) -> DataFrame:
    """For each written work, the write that `sets_values` and the one, often the same, that `sets_links`.

    They are the latest write and the latest that names a tag, among these and the ones `applied` before.
    Only the former are marked `is_new` and have record fields.
    """
    arrived = get_latest_per_work(
        writes.withColumn("has_tags", has_tags(writes)), "has_tags"
    )
    before = applied.join(writes, "work_id", "left_semi").withColumn(
        "is_new", F.lit(False)
    )
    contenders = arrived.withColumn("is_new", F.lit(True)).unionByName(
        before, allowMissingColumns=True
    )
    latest_first = Window.partitionBy("work_id").orderBy(
        *map(F.desc, WRITE_ORDER), "is_new"
    )
    roles = {
        "sets_values": F.row_number().over(latest_first) == 1,
        "sets_links": F.col("has_tags")
        & (F.count_if("has_tags").over(latest_first) == 1),
    }
    return contenders.withColumns(roles).where("sets_values OR sets_links")


def fetch_records(ids: DataFrame, objects: DataFrame) -> DataFrame:
    """The current record of each distinct `work_id` asked for, with `found` false where there is none."""
    wanted = ids.select("work_id").dropna().distinct()
    writes = valid(parse_writes(objects)).join(wanted, "work_id", "left_semi")
    records = get_latest_per_work(writes).select(*RECORD_SCHEMA, "last_modified")
    return wanted.join(records, "work_id", "left").withColumn(
        "found", F.col("last_modified").isNotNull()
    )


def compact_writes(writes: DataFrame) -> DataFrame:
    """Each work's latest valid write, with the number of other distinct writes it has `superseded`."""
    distinct = writes.select("work_id", write_id()).distinct()
    others = distinct.groupBy("work_id").agg((F.count("*") - 1).alias("superseded"))
    return get_latest_per_work(writes.select("work_id", *RAW_WRITE_SCHEMA)).join(
        others, "work_id"
    )
