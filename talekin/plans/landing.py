"""Raw zone jobs: land an intake batch, quarantine invalid writes, and compact the zone."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.records import key_from_id, record_to_json, write_id
from talekin.operators import catalog, raw
from talekin.runtime import run_concurrently, materialize_with_counts, releasing_steps
from talekin.settings import IntakeSettings
from talekin.sources.raw_zone import RawZone
from talekin.sources.store import VersionedStore

log = logging.getLogger(__name__)


def to_raw_objects(records: DataFrame) -> DataFrame:
    return records.select(
        key_from_id(F.col("work_id")).alias("object_key"),
        record_to_json().alias("body"),
    )


@releasing_steps()
def land(sightings: DataFrame, zone: RawZone, intake: IntakeSettings) -> int:
    """Write the run's intake to the raw zone and return the number of works landed.

    Each run writes one batch keyed by its run time. A retry finds that batch and writes nothing, because
    repeating the selection would skip the works already landed and add others, exceeding the cap.
    """
    zone.create()
    if zone.has_batch(intake.run_time):
        return zone.read_batch(intake.run_time).count()
    selected_works = catalog.intake_works(
        sightings, zone.read(after=intake.fresh_after), intake
    )
    landed_count = zone.add_batch(
        to_raw_objects(catalog.shape_records(selected_works)), intake.run_time
    )
    log.info("%d works landed for %s", landed_count, intake.run_time)
    return landed_count


def materialize_parsed(parsed: DataFrame) -> tuple[DataFrame, int, dict[str, int]]:
    """Materialize parsed writes and return them with the valid count and the rejection counts by reason."""
    reason_filters = {
        reason: F.col("reason") == reason for reason in raw.REJECTION_REASONS
    }
    writes, counts = materialize_with_counts(
        parsed, valid=F.col("reason").isNull(), **reason_filters
    )
    return (
        writes,
        counts["valid"],
        {reason: counts[reason] for reason in raw.REJECTION_REASONS if counts[reason]},
    )


def quarantine(
    rejected_writes: DataFrame, rejection_counts: dict[str, int], store: VersionedStore
) -> None:
    """Upsert rejected writes into quarantine, if any were counted. Repeated writes are stored only once."""
    draft = store.create().edit()
    if rejection_counts:
        draft.upsert(
            "rejected_writes", rejected_writes.withColumn("write_id", write_id())
        )
        draft.publish()
        log.warning("rejected writes by reason: %s", rejection_counts)


@releasing_steps()
def compact(source: RawZone, target: RawZone, rejects: VersionedStore) -> None:
    """Copy each work's current write, unchanged, into a new zone. The source is not modified."""
    keyed_writes = raw.parse_writes(source.read()).select(
        "work_id", "object_key", *raw.WRITE_ORDER, "reason"
    )
    parsed, _, rejection_counts = materialize_parsed(keyed_writes)
    run_concurrently(
        source.spark,
        lambda: target.fill(raw.compact_writes(raw.valid(parsed))),
        lambda: quarantine(raw.rejected(parsed), rejection_counts, rejects),
    )
