"""Tests for erasing works, switching encoders and serving lookups by ID, including reruns and interruptions."""

import re

import numpy as np
import pytest

from talekin import schemas
from talekin.functions.encoders import HashingEncoder
from talekin.plans import erasure, loading, vectors
from talekin.plans.indexing import SavedIndex
from talekin.plans.recommenders import UnknownWorkError, semantic_recommender
from talekin.plans.serving import Entries
from talekin.plans.training import LexicalModel
from talekin.plans.workspace import Workspace
from talekin.sources.files import Folder
from talekin.sources.store import Draft
from talekin.streaming.refresh import ingest_raw_writes
from tests.building import (
    NOW,
    RULES,
    make_df,
    make_points_df,
    collect_sorted_rows,
    save,
    make_tables,
    write,
)


def test_erasure_persists_across_interruptions_rebuilds_and_streaming(
    spark, tmp_path, monkeypatch
):
    other_key_write = write(1) | {"object_key": "other/x"}
    malformed_write = write(1) | {"body": "{"}
    retained_writes = [
        write(2, tags="Fluff"),
        write(3) | {"object_key": "works/1.json"},
        write(4, kudos="many"),
    ]
    writes = [
        write(1, tags="Angst,Fluff"),
        write(1, kudos="many"),
        other_key_write,
        malformed_write,
        *retained_writes,
    ]
    workspace = Workspace.under(
        spark,
        str(tmp_path),
        save(tmp_path / "history.parquet", schemas.RAW_WRITE_SCHEMA, writes),
    )
    takedowns_df = make_df(
        spark, schemas.TAKEDOWN_SCHEMA, [{"work_id": 1}, {"work_id": 1}, {}]
    )
    model_root = str(tmp_path / "model")

    def run_ingestion():
        return ingest_raw_writes(
            workspace.raw_zone.stream(), workspace, NOW, RULES, HashingEncoder()
        )

    run_ingestion()
    failure_paths = ["raw/generations", "tables/versions"]
    original_move_to = Folder.move_to

    def fail_once_per_path(self: Folder, target: Folder) -> None:
        if failure_paths and failure_paths[0] in target.path:
            raise InterruptedError(failure_paths.pop(0))
        original_move_to(self, target)

    monkeypatch.setattr(Folder, "move_to", fail_once_per_path)
    while failure_paths:
        with pytest.raises(InterruptedError):
            erasure.erase(takedowns_df, workspace, model_root)
    assert erasure.erase(takedowns_df, workspace, model_root) == (0, 1, 0, 2, 0)
    assert collect_sorted_rows(workspace.raw_zone.read()) == collect_sorted_rows(
        make_df(spark, schemas.RAW_WRITE_SCHEMA, retained_writes)
    )
    assert collect_sorted_rows(
        workspace.quarantine.latest().read("rejected_writes"), "object_key"
    ) == [("works/4.json",)]
    assert workspace.raw_zone.unused_folders() == [
        f"{workspace.raw_zone.root.path}/writes"
    ]
    for df in (
        LexicalModel.load(spark, model_root).display,
        run_ingestion().read("applied_writes"),
        loading.rebuild(workspace, NOW).tables.works,
        workspace.vectors.latest().read("points"),
    ):
        assert collect_sorted_rows(df, "work_id") == [(2,), (3,)]


def test_prune_removes_points_from_table_and_index(spark, tmp_path):
    make_points_df(spark, np.ones((4, 2))).write.parquet(str(tmp_path / "points"))
    store = Workspace.under(spark, str(tmp_path)).vectors
    points_df = vectors.open_vectors(
        store, dimensions=2, existing=str(tmp_path / "points")
    ).read("points")
    SavedIndex.build(points_df, str(tmp_path / "index"))
    takedowns_df = make_df(
        spark,
        schemas.TAKEDOWN_SCHEMA,
        [{"work_id": 0}, {"work_id": 0}, {"tag_id": 1}, {"work_id": 9}],
    )
    assert [
        vectors.prune(
            takedowns_df, store, SavedIndex.load(spark, str(tmp_path / "index"))
        )
        for _ in range(2)
    ] == [1, 0]
    neighbors_df = SavedIndex.load(spark, str(tmp_path / "index")).search(points_df, 1)
    assert (
        collect_sorted_rows(neighbors_df, "seed_id", "work_id")
        == [(1, 2), (2, 1), (3, 1)]
        and store.latest().number == 1
    )
    with pytest.raises(UnknownWorkError):
        semantic_recommender(store.latest().read("points")).recommend(0)


def test_vector_table_enforces_single_encoder_and_switches_atomically(
    spark, tmp_path, monkeypatch
):
    store = Workspace.under(spark, str(tmp_path)).vectors
    old_encoder = HashingEncoder()
    new_encoder = HashingEncoder(name="other")
    vectors.embed_corpus(
        make_tables(spark, [{"work_id": 1}, {"work_id": 2}]), RULES, old_encoder, store
    )
    tables = make_tables(spark, [{"work_id": 2}, {"work_id": 3}])
    with pytest.raises(
        vectors.EncoderMismatchError, match="'word-hashing', not 'other'"
    ):
        vectors.embed_corpus(tables, RULES, new_encoder, store)
    with pytest.raises(vectors.EncoderMismatchError, match="not 'outside'"):
        vectors.apply_updates(make_df(spark, schemas.VECTOR_UPDATE_SCHEMA, []), store)

    def fail_publish(draft: Draft, **notes) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", fail_publish)
        vectors.switch_encoder(tables, RULES, new_encoder, store)
    assert collect_sorted_rows(
        vectors.open_vectors(store, old_encoder.name).read("points"), "work_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        vectors.switch_encoder(tables, RULES, new_encoder, store).points, "work_id"
    ) == [(2,), (3,)]
    with pytest.raises(vectors.EncoderMismatchError):
        vectors.embed_works(tables, RULES, old_encoder, store)


def test_point_lookup_reads_one_shard_and_matches_batch_lookup(spark, tmp_path, capsys):
    writes_df = make_df(
        spark, schemas.RAW_WRITE_SCHEMA, [write(work_id) for work_id in range(1, 400)]
    )
    tables = make_tables(
        spark, [{"work_id": 1, "tags": ["b", "a", "a"]}, {"work_id": 2}]
    )
    Entries.publish(
        writes_df,
        tables,
        make_points_df(spark, np.zeros((2, 2))),
        str(tmp_path),
        per_shard=20,
    )
    entries = Entries.load(spark.newSession(), str(tmp_path))
    batch_rows = collect_sorted_rows(
        entries.fetch(entries.version.store.spark.range(2_000).toDF("work_id"))
    )
    assert [(row[1], row[5]) for row in (*batch_rows[:4], batch_rows[400])] == [
        ("embedded", None),
        ("embedded", "a | b"),
        ("loaded", ""),
        ("landed", None),
        ("unknown", None),
    ]
    assert all(
        collect_sorted_rows(entries.fetch(work_id)) == [batch_rows[work_id]]
        for work_id in (1, 3, 400)
    )
    entries.fetch(3).explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*shard#\d+ = \d+.*EqualTo\(work_id,3\)",
        capsys.readouterr().out,
    )
