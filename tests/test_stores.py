"""Tests for publishing, upserting and importing tables."""

import pytest

from talekin import schemas
from talekin.plans.loading import import_tables
from talekin.sources import store as stores
from talekin.sources.store import VersionedStore, TableSpec
from talekin.sources.stores import open_work_store
from talekin.sources.tables import SchemaMismatchError, Tables
from tests.building import NOW, make_df, collect_sorted_rows, save, make_tables

KEY_VALUE_SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def store(spark, tmp_path) -> VersionedStore:
    return VersionedStore(
        spark,
        str(tmp_path / "a store"),
        {
            "left": TableSpec(KEY_VALUE_SCHEMA, ("key",)),
            "right": TableSpec(KEY_VALUE_SCHEMA),
        },
    )


def test_writes_are_invisible_until_published_and_old_versions_are_unchanged(
    spark, store
):
    empty_version = store.create()
    draft = empty_version.edit().replace_all(
        dict.fromkeys(["left", "right"], make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    )
    assert store.latest().folders == {}
    draft.publish()
    assert (
        collect_sorted_rows(store.create().read("left"))
        == collect_sorted_rows(store.latest().read("right"))
        == [(1, "a")]
    )
    assert collect_sorted_rows(empty_version.read("left")) == []


def test_second_concurrent_writer_fails_to_publish(store):
    first_draft = store.create().edit()
    second_draft = store.create().edit()
    first_draft.publish(winner="one")
    with pytest.raises(FileExistsError):
        second_draft.publish(winner="other")
    assert store.latest().notes == {"winner": "one"}


def test_upsert_replaces_all_rows_for_key_across_merges_and_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 3)
    for rows in (
        [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        [(1, "e"), (4, "f")],
        [],
        [(4, "g"), (4, None)],
        [(2, "h")],
    ):
        draft = store.create().edit()
        draft.upsert("left", make_df(spark, KEY_VALUE_SCHEMA, rows))
        assert len(draft.publish().folders["left"]) <= 3
    expected = [(1, "e"), (2, "h"), (3, "d"), (4, None), (4, "g")]
    assert collect_sorted_rows(store.latest().read("left")) == expected
    store.compact()
    (folder,) = store.latest().folders["left"]
    unused_folders = store.unused_folders()
    assert len(unused_folders) == len((store.root / "left").names()) - 1 and not any(
        folder in path for path in unused_folders
    )
    assert collect_sorted_rows(store.latest().read("left")) == expected


@pytest.mark.parametrize(
    ("tag_columns", "message"),
    [
        ({"id": "bigint"}, "tag_names has no column name"),
        ({"id": "string", "name": "string"}, "tag_names.id is string"),
    ],
)
def test_import_rejects_schema_mismatch(spark, tmp_path, tag_columns, message):
    for name, schema in {
        "works": schemas.WORKS_SCHEMA,
        "tag_names": tag_columns,
        "work_tags": schemas.WORK_TAGS_SCHEMA,
    }.items():
        save(tmp_path / f"{name}.parquet", schema, [])
    with pytest.raises(SchemaMismatchError, match=message):
        Tables.from_folder(spark, str(tmp_path))


def test_imports_tables_over_jdbc(spark, tmp_path):
    """Use Derby, which ships with Spark, as an in-memory database in the session's JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:archive;create=true"
    first_work = {
        "work_id": 1,
        "title": "é",
        "complete": True,
        "insert_at": NOW.replace(tzinfo=None),
        "tags": ["a", "b"],
    }
    source = make_tables(
        spark, [first_work, {"work_id": 90, "publish_date": NOW.date(), "tags": ["b"]}]
    )
    int_id_tags_df = source.tag_names.selectExpr("int(id) AS id", "name")
    for name, df in {
        "works": source.works,
        "tags": int_id_tags_df,
        "work_tags": source.work_tags,
    }.items():
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, name)

    jdbc_tables = Tables.from_database(
        spark, {"url": url}, {"tag_names": "tags"}, connections=3
    )
    assert jdbc_tables.works.rdd.getNumPartitions() == 3
    store = open_work_store(spark, str(tmp_path / "tables"))
    for imported_df, source_df in zip(
        Tables.of(import_tables(jdbc_tables, store)), source
    ):
        assert imported_df.dtypes == source_df.dtypes and collect_sorted_rows(
            imported_df
        ) == collect_sorted_rows(source_df)
    with pytest.raises(FileExistsError):
        import_tables(jdbc_tables, store)
