"""Jobs that modify works, tags and links. Each job publishes the three tables atomically."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from talekin.operators import catalog, raw, upserts
from talekin.operators.corpus import with_tags
from talekin.plans.landing import materialize_parsed, quarantine
from talekin.plans.workspace import Workspace
from talekin.runtime import run_concurrently, materialize, releasing_steps
from talekin.schemas import RECORD_SCHEMA, WORKS_SCHEMA, empty_frame
from talekin.sources.store import Draft, VersionedStore, Version
from talekin.sources.stores import LOAD_TABLES
from talekin.sources.tables import Tables

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# The version from which every link is known to reference an existing tag and no work links to a tag name twice.
_LINKS_VALID_SINCE_KEY = "links_sound_since"
# Each table's id high-water mark, recorded on every deletion so that ids are never reused.
_MAX_IDS_KEY = "highest_ids"


class KeyViolationError(ValueError):
    """Raised when a load contains a null or duplicate `work_id`."""


@dataclass(frozen=True)
class LoadResult:
    """The store version after a load and the number of works inserted or updated."""

    version: Version
    loaded: int

    @property
    def mended_links(self) -> bool:
        """Whether this load validated all links, and so may also have changed the links of other works."""
        return self.version.notes.get(_LINKS_VALID_SINCE_KEY) == self.version.number

    @property
    def tables(self) -> Tables:
        return Tables.of(self.version)

    @property
    def changes(self) -> DataFrame:
        """The loaded works, each with its `change` type."""
        if self.loaded:
            return self.version.read("last_load")
        return empty_frame(self.version.store.spark, LOAD_TABLES["last_load"].columns)

    def works(self) -> DataFrame:
        """Return all works after the load, with `tags` and `change` columns."""
        return upserts.with_change_type(
            with_tags(self.tables), self.changes
        ).selectExpr(*WORKS_SCHEMA, "tags", "change")


def import_tables(source: Tables, store: VersionedStore) -> Version:
    """Copy the three tables, unchanged, into an empty store."""
    base = store.create()
    if any(base.folders.values()):
        raise FileExistsError(f"{store.root.path} already holds tables")
    return base.edit().replace_all(source._asdict()).publish()


def _get_max_assigned_id(version: Version, table: str) -> int:
    return version.notes.get(_MAX_IDS_KEY, {}).get(table, 0)


def write_works(draft: Draft, records: DataFrame, run_time: datetime) -> None:
    """Upsert one work per record. Ids are assigned first, using only the key columns."""
    base = draft.base
    assigned_ids = upserts.assign_work_ids(
        base.read("works"), records, run_time, _get_max_assigned_id(base, "works")
    )
    draft.upsert(
        "works",
        upserts.build_work_rows(draft.replace("last_load", assigned_ids), records),
    )


def assign_tag_ids(draft: Draft, work_tag_names: DataFrame) -> DataFrame:
    """Return the existing or new `tag_id` for each name, materialized so that skewed join partitions can be split."""
    return materialize(
        upserts.tag_ids(
            draft.base.read("tag_names"),
            work_tag_names,
            _get_max_assigned_id(draft.base, "tag_names"),
        )
    )


def write_tags(draft: Draft, tag_ids: DataFrame) -> None:
    """Insert the tag names that were assigned new ids."""
    draft.upsert(
        "tag_names", tag_ids.where("is_new").selectExpr("tag_id AS id", "name")
    )


def write_links(draft: Draft, work_tag_names: DataFrame, tag_ids: DataFrame) -> None:
    """Replace the tag links of every work in `work_tag_names`.

    Imported links may be duplicated or orphaned, and a new tag given a missing tag's id would inherit its links.
    The first load therefore rewrites the table to drop them; later loads upsert only their own links.
    """
    links = work_tag_names.join(tag_ids, "name").select("work_id", "tag_id")
    if draft.notes.get(_LINKS_VALID_SINCE_KEY):
        draft.upsert("work_tags", links)
        return
    unaffected_links = draft.base.read("work_tags").join(
        work_tag_names, "work_id", "left_anti"
    )
    draft.replace(
        "work_tags",
        links.unionByName(
            upserts.get_valid_links(unaffected_links, draft.base.read("tag_names"))
        ),
    )
    draft.notes[_LINKS_VALID_SINCE_KEY] = draft.base.number + 1


def write_records(
    draft: Draft,
    records: DataFrame,
    run_time: datetime,
    work_tag_names: DataFrame,
    all_names: DataFrame | None = None,
) -> None:
    """Write works from `records`, links from `work_tag_names`, and tags from `all_names` (default: the linked names)."""

    def write_tags_and_links() -> None:
        tag_ids = assign_tag_ids(
            draft, work_tag_names if all_names is None else all_names
        )
        run_concurrently(
            records.sparkSession,
            lambda: write_tags(draft, tag_ids),
            lambda: write_links(draft, work_tag_names, tag_ids),
        )

    run_concurrently(
        records.sparkSession,
        lambda: write_works(draft, records, run_time),
        write_tags_and_links,
    )


@releasing_steps()
def load_records(
    records: DataFrame, store: VersionedStore, run_time: datetime, **notes: Any
) -> LoadResult:
    """Upsert one record per work. `tags` may be comma-separated or an array; if empty, existing links are kept.

    Raises KeyViolationError, leaving the store unchanged, if any `work_id` is null or duplicated.
    """
    records = materialize(records.selectExpr(*RECORD_SCHEMA))
    count, non_null_count, distinct_count = records.selectExpr(
        "count(*)", "count(work_id)", "count(DISTINCT work_id)"
    ).first()
    if distinct_count != count:
        raise KeyViolationError(
            f"{count - non_null_count} records have no work_id and {non_null_count - distinct_count} repeat one"
        )
    return _load_records(records, count, store, run_time, **notes)


def _load_records(
    records: DataFrame,
    count: int,
    store: VersionedStore,
    run_time: datetime,
    **notes: Any,
) -> LoadResult:
    base = store.create()
    log.info("loading %d works", count)
    if not count:
        return LoadResult(base, 0)
    draft = base.edit()
    write_records(draft, records, run_time, upserts.explode_tag_names(records))
    return LoadResult(draft.publish(loaded=count, **notes), count)


def process_valid_writes(
    objects: DataFrame,
    quarantine_store: VersionedStore,
    process: Callable[[DataFrame], Result],
) -> Result:
    """Parse raw objects once, then concurrently `process` the valid writes and quarantine the rejected ones."""
    parsed, _, rejection_counts = materialize_parsed(raw.parse_writes(objects))
    return run_concurrently(
        quarantine_store.spark,
        lambda: process(raw.valid(parsed)),
        lambda: quarantine(raw.rejected(parsed), rejection_counts, quarantine_store),
    )[0]


@releasing_steps()
def load_fresh(
    workspace: Workspace, run_time: datetime, fresh_after: datetime, **notes: Any
) -> LoadResult:
    """Load each work's latest valid write after `fresh_after`, and quarantine the rejected writes in that window."""
    parsed = raw.parse_writes(workspace.raw_zone.read(after=fresh_after))
    latest_and_rejected, valid_count, rejection_counts = materialize_parsed(
        raw.get_latest_and_rejected(parsed)
    )
    return run_concurrently(
        workspace.spark,
        lambda: _load_records(
            raw.valid(latest_and_rejected),
            valid_count,
            workspace.tables,
            run_time,
            **notes,
        ),
        lambda: quarantine(
            latest_and_rejected.where("reason IS NOT NULL"),
            rejection_counts,
            workspace.quarantine,
        ),
    )[0]


def load_catalog(
    sightings: DataFrame,
    store: VersionedStore,
    run_time: datetime,
    language: str = "English",
) -> LoadResult:
    """Load works directly from the catalog. Tags remain arrays, so commas within tag names are preserved."""
    works = catalog.in_language(catalog.current_works(sightings), language)
    return load_records(
        catalog.shape_records(works, tags_as_list=True), store, run_time
    )


@releasing_steps()
def rebuild(workspace: Workspace, run_time: datetime) -> LoadResult:
    """Load the entire raw zone. The result is equivalent to replaying its valid writes in order."""

    def replay(writes: DataFrame) -> LoadResult:
        draft = workspace.tables.create().edit()
        empty_applied_writes = empty_frame(
            workspace.spark, LOAD_TABLES["applied_writes"].columns
        )
        effective_writes = materialize(
            raw.get_effective_writes(writes, empty_applied_writes).drop("body")
        )
        records = effective_writes.where("sets_values")
        work_tag_names = upserts.explode_tag_names(effective_writes.where("sets_links"))
        write_records(
            draft,
            records,
            run_time,
            work_tag_names,
            all_names=upserts.explode_tag_names(writes),
        )
        loaded_count = records.count()
        log.info("rebuilt %d works", loaded_count)
        return LoadResult(draft.publish(loaded=loaded_count), loaded_count)

    return process_valid_writes(workspace.raw_zone.read(), workspace.quarantine, replay)


def take_down(
    takedowns: DataFrame, store: VersionedStore, forget: bool = False
) -> Version:
    """Rewrite the three tables to delete the works and tags in `takedowns`, along with their links.

    If `forget` is set, also delete those works from `applied_writes`.
    """
    base = store.create()
    remaining = upserts.apply_takedowns(Tables.of(base), takedowns)._asdict()
    if forget and base.folders.get("applied_writes"):
        remaining["applied_writes"] = base.read("applied_writes").join(
            takedowns, "work_id", "left_anti"
        )
    return _publish_deletion(base, remaining)


def drop_unused_tags(store: VersionedStore) -> Version:
    """Delete unreferenced tags, and deduplicate the links if no load has validated them yet."""
    base = store.create()
    remaining = {"tag_names": upserts.get_used_tags(Tables.of(base))}
    if not base.notes.get(_LINKS_VALID_SINCE_KEY):
        remaining["work_tags"] = base.read("work_tags").distinct()
    return _publish_deletion(base, remaining)


def _publish_deletion(base: Version, remaining: dict[str, DataFrame]) -> Version:
    def get_max_ids() -> dict[str, int]:
        id_tables = "works", "tag_names"
        return {
            name: upserts.get_max_id(
                base.read(name), _get_max_assigned_id(base, name)
            ).first()[0]
            for name in id_tables
        }

    draft, max_ids = run_concurrently(
        base.store.spark, lambda: base.edit().replace_all(remaining), get_max_ids
    )
    return draft.publish(**{_MAX_IDS_KEY: max_ids})
