"""Tests for loads, takedowns and the weekly refresh, including reruns and failure recovery."""

from datetime import timedelta

import pytest

from talekin import schemas
from talekin.functions.encoders import HashingEncoder
from talekin.operators import audits, upserts
from talekin.plans import loading, weekly
from talekin.plans.workspace import Workspace
from talekin.settings import IntakeSettings
from talekin.sources.files import Folder
from talekin.sources.tables import Tables
from tests.building import (
    NOW,
    PAIRING,
    RULES,
    WEEK_AGO,
    make_df,
    collect_sorted_rows,
    save,
    make_catalog_row,
    make_tables,
    write,
)


def make_workspace(spark, folder, writes) -> Workspace:
    return Workspace.under(
        spark,
        str(folder),
        save(folder / "history.parquet", schemas.RAW_WRITE_SCHEMA, writes),
    )


def collect_table_rows(version) -> list[list[tuple]]:
    return [collect_sorted_rows(df) for df in Tables.of(version)]


def test_sequential_upserts_update_fields_and_preserve_id_and_insert_time(
    spark, tmp_path
):
    store = make_workspace(spark, tmp_path, []).tables
    steps = [
        (5, "A, B,,", "A | B", "inserted"),
        (None, "B,C", "B | C", "updated"),
        (1, " ,", "B | C", "updated"),
    ]
    identities = set()
    for day_offset, (kudos, tags, expected_tags, expected_change) in enumerate(
        [*steps, (2, "C,C,c", "C | c", "updated")]
    ):
        records_df = make_df(
            spark, schemas.RECORD_SCHEMA, [{"work_id": 7, "kudos": kudos, "tags": tags}]
        )
        load = loading.load_records(records_df, store, NOW + timedelta(day_offset))
        ((*identity, stored_fields),) = collect_sorted_rows(
            load.works().selectExpr("id", "insert_at", "struct(kudos, tags, change)")
        )
        assert stored_fields == {
            "kudos": kudos,
            "tags": expected_tags,
            "change": expected_change,
        }
        identities.add(tuple(identity))
    assert [insert_at for _, insert_at in identities] == [NOW.replace(tzinfo=None)]
    assert collect_sorted_rows(load.tables.tag_names, "name") == [
        ("A",),
        ("B",),
        ("C",),
        ("c",),
    ]


def test_new_ids_are_unique_above_existing_max_and_independent_of_partitioning(spark):
    works_df = make_df(
        spark,
        schemas.WORKS_SCHEMA,
        [{"id": 5_000, "work_id": 1}, {"id": -3, "work_id": 2}],
    )
    records_df = make_df(
        spark,
        schemas.RECORD_SCHEMA,
        [{"work_id": work_id} for work_id in range(1, 3_000)],
    )
    ids = dict(
        collect_sorted_rows(
            upserts.assign_work_ids(works_df, records_df, NOW), "work_id", "id"
        )
    )
    assert ids == dict(
        collect_sorted_rows(
            upserts.assign_work_ids(works_df, records_df.repartition(3), NOW),
            "work_id",
            "id",
        )
    )
    assert len(set(ids.values())) == 2_999
    assert (ids.pop(1), ids.pop(2)) == (5_000, -3) and min(ids.values()) > 5_000


def test_new_tag_does_not_inherit_orphaned_links(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path, [write(2, tags="new,old")])
    base_tables = make_tables(spark, [{"work_id": 1, "tags": ["old"]}])
    orphaned_links_df = make_df(
        spark, schemas.WORK_TAGS_SCHEMA, [(1, tag_id) for tag_id in range(2_048)]
    )
    loading.import_tables(
        base_tables._replace(work_tags=orphaned_links_df), workspace.tables
    )
    load = loading.load_fresh(workspace, NOW, WEEK_AGO)
    assert collect_sorted_rows(load.works(), "work_id", "tags") == [
        (1, "old"),
        (2, "new | old"),
    ]
    assert collect_sorted_rows(load.tables.tag_names.where("name = 'old'")) == [
        (0, "old")
    ]


def test_load_and_quarantine_are_idempotent(spark, tmp_path):
    workspace = make_workspace(
        spark,
        tmp_path,
        [write(1, tags="a,b"), write(2, tags="b"), write(3, kudos="many")],
    )
    first_load, second_load = (
        loading.load_fresh(workspace, NOW + timedelta(day_offset), WEEK_AGO)
        for day_offset in (0, 1)
    )
    assert first_load.loaded == 2 and collect_table_rows(
        first_load.version
    ) == collect_table_rows(second_load.version)
    assert collect_sorted_rows(
        workspace.quarantine.latest().read("rejected_writes"), "reason"
    ) == [("bad_value",)]


def test_load_without_new_records_publishes_no_version(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path, [write(1, days_ago=7)])
    assert loading.load_fresh(workspace, NOW, WEEK_AGO).loaded == 0
    assert workspace.tables.latest().number == 0


def test_rebuild_matches_replaying_all_writes(spark, tmp_path):
    writes = [
        write(1, 30, kudos=1, tags="gone"),
        write(1, 20, kudos=2, tags="kept"),
        write(1, 10, tags=","),
    ]
    load = loading.rebuild(make_workspace(spark, tmp_path, writes), NOW)
    assert collect_sorted_rows(load.works(), "work_id", "kudos", "tags") == [
        (1, None, "kept")
    ]
    assert collect_sorted_rows(load.tables.tag_names, "name") == [("gone",), ("kept",)]


def test_takedowns_cascade_to_links_only(spark, tmp_path):
    store = make_workspace(spark, tmp_path, []).tables
    works = [
        {"work_id": 1, "tags": ["a", "c"]},
        {"work_id": 2, "tags": ["a", "b"]},
        {"work_id": 3, "tags": ["a"]},
    ]
    loading.import_tables(make_tables(spark, works), store)
    takedowns_df = make_df(
        spark,
        schemas.TAKEDOWN_SCHEMA,
        [{"work_id": 1, "tag_id": 0}, {"work_id": 1}, {"work_id": 99}, {}],
    )
    first_result, second_result = (
        collect_table_rows(loading.take_down(takedowns_df, store)) for _ in range(2)
    )
    assert first_result == second_result
    assert [row[1] for row in first_result[0]] == [2, 3] and first_result[1:] == [
        [(1, "b"), (2, "c")],
        [(2, 1)],
    ]


def test_deleted_ids_are_not_reused_so_replayed_takedown_is_noop(spark, tmp_path):
    def run_load() -> Tables:
        store = Workspace.under(spark, str(tmp_path)).tables
        return loading.load_records(
            make_df(spark, schemas.RECORD_SCHEMA, [{"work_id": 1, "tags": "a,b"}]),
            store,
            NOW,
        ).tables

    initial_tables = run_load()
    store = Workspace.under(spark, str(tmp_path)).tables
    tag_ids = [tag_id for tag_id, _ in collect_sorted_rows(initial_tables.tag_names)]
    loading.take_down(
        make_df(spark, schemas.TAKEDOWN_SCHEMA, [{"work_id": 1, "tag_id": tag_ids[1]}]),
        store,
    )
    assert collect_table_rows(loading.drop_unused_tags(store)) == [[], [], []]
    reloaded_tables = run_load()
    assert collect_sorted_rows(reloaded_tables.works, "id") > collect_sorted_rows(
        initial_tables.works, "id"
    )
    assert collect_sorted_rows(reloaded_tables.tag_names)[0][0] > tag_ids[1]
    replayed_version = loading.take_down(
        make_df(
            spark, schemas.TAKEDOWN_SCHEMA, [{"tag_id": tag_id} for tag_id in tag_ids]
        ),
        store,
    )
    assert collect_table_rows(replayed_version) == [
        collect_sorted_rows(df) for df in reloaded_tables
    ]


@pytest.mark.parametrize("work_ids", [[7, 7], [7, None]])
def test_load_rejects_null_and_duplicate_keys(spark, tmp_path, work_ids):
    store = make_workspace(spark, tmp_path, []).tables
    with pytest.raises(loading.KeyViolationError):
        loading.load_records(
            make_df(
                spark,
                schemas.RECORD_SCHEMA,
                [{"work_id": work_id} for work_id in work_ids],
            ),
            store,
            NOW,
        )
    assert not store.exists()


def test_load_deduplicates_work_tag_links(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path, [write(2, tags="a,a")])
    tags_df = make_df(spark, schemas.TAG_NAMES_SCHEMA, [(1, "a"), (2, "a"), (3, "a")])
    links_df = make_df(
        spark, schemas.WORK_TAGS_SCHEMA, [(1, 3), (1, 2), (1, 2), (2, 3)]
    )
    loading.import_tables(
        Tables(make_tables(spark, [{"work_id": 1}]).works, tags_df, links_df),
        workspace.tables,
    )
    assert collect_sorted_rows(
        loading.load_fresh(workspace, NOW, WEEK_AGO).tables.work_tags
    ) == [(1, 2), (2, 1)]


def test_integrity_check_reports_all_violation_types(spark):
    tables = Tables(
        make_df(
            spark, schemas.WORKS_SCHEMA, [(1, 10), (1, 10), (None, None), (None, 11)]
        ),
        make_df(
            spark,
            schemas.TAG_NAMES_SCHEMA,
            [(1, "a"), (1, "a"), (2, "A"), (None, None)],
        ),
        make_df(
            spark,
            schemas.WORK_TAGS_SCHEMA,
            [(10, 1), (10, 1), (12, 3), (None, 3), (None, 3), (11, None)],
        ),
    )
    incoming_df = make_df(
        spark, schemas.RECORD_SCHEMA, [{"work_id": 10, "tags": "x, x ,X,,"}]
    )
    assert collect_sorted_rows(
        audits.find_integrity_violations(tables, incoming_df)
    ) == [
        ("foreign_key", "work_tags.tag_id", "3", 3),
        ("foreign_key", "work_tags.work_id", "12", 1),
        ("not_null", "tag_names.id", "", 1),
        ("not_null", "tag_names.name", "", 1),
        ("not_null", "work_tags.tag_id", "", 1),
        ("not_null", "work_tags.work_id", "", 2),
        ("not_null", "works.id", "", 2),
        ("not_null", "works.work_id", "", 1),
        ("unique", "incoming", "10:x", 2),
        ("unique", "tag_names.id", "1", 2),
        ("unique", "tag_names.name", "a", 2),
        ("unique", "work_tags", "10:1", 2),
        ("unique", "works.id", "1", 2),
        ("unique", "works.work_id", "10", 2),
    ]


def test_weekly_refresh_recovers_from_failure_before_each_commit(
    spark, tmp_path, monkeypatch
):
    catalog_rows = [
        make_catalog_row(work_id, kudos=work_id, tags=[f"tag {work_id}"])
        for work_id in range(1, 6)
    ]
    catalog_df = make_df(spark, schemas.CATALOG_SCHEMA, catalog_rows)
    workspace = make_workspace(spark, tmp_path, [write(5, kudos=50)])
    loading.import_tables(
        make_tables(spark, [{"work_id": 1, "tags": ["old"]}, {"work_id": 4}]),
        workspace.tables,
    )
    failure_paths = [
        "raw/writes",
        "tables/versions/0000000002",
        "vectors/versions/0000000001",
    ]
    original_move_to = Folder.move_to

    def fail_once_per_path(self: Folder, target: Folder) -> None:
        if failure_paths and failure_paths[0] in target.path:
            raise InterruptedError(failure_paths.pop(0))
        original_move_to(self, target)

    def run_refresh() -> weekly.RefreshResult:
        return weekly.refresh(
            catalog_df,
            workspace,
            IntakeSettings(NOW, PAIRING, cap=2),
            RULES,
            HashingEncoder(),
        )

    monkeypatch.setattr(Folder, "move_to", fail_once_per_path)
    while failure_paths:
        with pytest.raises(InterruptedError):
            run_refresh()
    for result in (run_refresh(), run_refresh()):
        assert (result.landed, result.load.loaded, result.embedding.upserted) == (
            2,
            3,
            4,
        )
        assert (result.load.version.number, result.embedding.version.number) == (2, 1)
        assert workspace.raw_zone.lines().count() == 2
        assert collect_sorted_rows(
            result.points(), "work_id", "change", "kudos", "tags", "dimensions"
        ) == [
            (1, "kept", 0, "old", 384),
            (3, "inserted", 3, "tag 3", 384),
            (4, "updated", 4, "tag 4", 384),
            (5, "inserted", 50, "", 384),
        ]


def test_integrity_check_scales_partitions_with_key_count(spark, monkeypatch):
    base_tables = make_tables(
        spark, [{"work_id": work_id, "tags": ["a"]} for work_id in range(40)]
    )
    links_df = make_df(
        spark, schemas.WORK_TAGS_SCHEMA, [(work_id, 7) for work_id in range(40)]
    ).repartition(3)
    tables = base_tables._replace(work_tags=links_df)
    incoming_df = make_df(spark, schemas.RECORD_SCHEMA, [])
    baseline_df = audits.find_integrity_violations(tables, incoming_df)
    monkeypatch.setattr(
        audits, "KEYS_PER_TASK", 20 / spark.sparkContext.defaultParallelism
    )
    repartitioned_df = audits.find_integrity_violations(tables, incoming_df)
    assert (
        collect_sorted_rows(repartitioned_df)
        == collect_sorted_rows(baseline_df)
        == [("foreign_key", "work_tags.tag_id", "7", 40)]
    )
    assert repartitioned_df.rdd.getNumPartitions() > baseline_df.rdd.getNumPartitions()
