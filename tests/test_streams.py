"""Tests that streaming results match a single batch run, regardless of arrival order, batching or restarts."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from talekin import schemas
from talekin.functions.encoders import HashingEncoder
from talekin.operators import corpus
from talekin.plans import loading
from talekin.plans.indexing import SavedIndex
from talekin.plans.recommenders import semantic_recommender
from talekin.plans.training import train
from talekin.plans.workspace import Workspace
from talekin.queries import streams, streams_sql
from talekin.queries.common import train_scratch_model, create_scratch_workspace
from talekin.sources.export import EXPORTED_TABLES, ExportReader, stream_parquet
from talekin.sources.store import Draft
from talekin.sources.tables import Tables
from talekin.streaming import matches, monitors, refresh, requests
from tests import brute_force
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
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Run a job and crash it right after its first publish, before Spark commits the micro-batch."""
    original_publish = Draft.publish

    def publish_then_fail(draft: Draft, **notes) -> None:
        original_publish(draft, **notes)
        raise InterruptedError("stopped by the test")

    def run(job: Callable[[], object]) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Draft, "publish", publish_then_fail)
            job()

    return run


@pytest.fixture
def roughly(spark, folder, tmp_path, stop_after_publishing):
    """Stream a table to a job in two shuffled, overlapping micro-batches, replaying the first after a crash."""

    def run_with_replay(
        table_name: str, job: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = pq.read_table(f"{folder}/{table_name}.parquet")
        order = np.random.default_rng(9).permutation(table.num_rows)
        (tmp_path / "in").mkdir()
        for batch_id, indices in enumerate(
            (order[: 2 * len(order) // 3], order[len(order) // 3 :])
        ):
            pq.write_table(table.take(indices), tmp_path / "in" / f"{batch_id}.parquet")
        stream_df = stream_parquet(
            spark, str(tmp_path / "in"), EXPORTED_TABLES[table_name], files_per_batch=1
        )
        stop_after_publishing(lambda: job(stream_df))
        return job(stream_df)

    return run_with_replay


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (monitors.count_landings, streams_sql.STREAM_LANDING_COUNTS),
        (monitors.track_kudos, streams_sql.STREAM_KUDOS_GAIN),
    ],
    ids=["landings", "kudos"],
)
def test_monitors_match_batch_sql(roughly, folder, tmp_path, job, statement):
    result_df = roughly(
        "raw_objects", lambda stream_df: job(stream_df, str(tmp_path / "out"))
    )
    assert_same_rows(result_df.toArrow(), run_sql(statement, folder))


def test_vector_updates_match_batch_sql(spark, roughly, folder):
    store = create_scratch_workspace(
        ExportReader(spark, folder), "work_vectors"
    ).vectors
    points_df = roughly(
        "vector_updates",
        lambda stream_df: refresh.ingest_vector_updates(stream_df, store),
    )
    expected = run_sql(streams_sql.STREAM_VECTOR_UPSERTS, folder)
    assert_same_rows(
        points_df.select(*schemas.POINT_SCHEMA, "update_id").toArrow(), expected
    )


def test_late_writes_backfill_tag_links_without_overwriting_newer_values(
    spark, tmp_path, stop_after_publishing
):
    workspace = Workspace.under(spark, str(tmp_path / "archive"), str(tmp_path / "in"))
    initial_tables = make_tables(
        spark, [{"work_id": work_id, "tags": ["Stored"]} for work_id in (1, 4, 5)]
    )
    loading.import_tables(initial_tables, workspace.tables)

    def run_ingestion():
        return refresh.ingest_raw_writes(
            workspace.raw_zone.stream(), workspace, NOW, RULES, HashingEncoder()
        )

    first_batch = [
        write(1, title="new"),
        write(2, title="new", tags="New"),
        write(3, title="a", tags="First"),
        write(5),
    ]
    save(tmp_path / "in" / "0.parquet", schemas.RAW_WRITE_SCHEMA, first_batch)
    stop_after_publishing(run_ingestion)
    late_writes = [
        *(write(work_id, 40, title="old", tags="Late") for work_id in (1, 2)),
        write(3, title="b", tags="Tie"),
    ]
    save(
        tmp_path / "in" / "1.parquet",
        schemas.RAW_WRITE_SCHEMA,
        [*late_writes, write(2, 0, kudos="many")],
    )
    os.utime(tmp_path / "in" / "1.parquet", (0, 0))
    workspace.raw_zone.add_batch(
        make_df(spark, schemas.RAW_WRITE_SCHEMA, [write(6, tags="Landed")]), NOW
    )

    works_df = corpus.with_tags(Tables.of(run_ingestion()))
    texts_df = workspace.vectors.latest().read("points").select("work_id", "text")
    assert collect_sorted_rows(
        works_df.join(texts_df, "work_id", "left"), "work_id", "title", "tags", "text"
    ) == [
        (1, "new", "Late", "Late"),
        (2, "new", "New", "New"),
        (3, "b", "Tie", "Tie"),
        (4, None, "Stored", None),
        (5, None, "Stored", "Stored"),
        (6, None, "Landed", "Landed"),
    ]
    assert collect_sorted_rows(
        workspace.quarantine.latest().read("rejected_writes"), "reason"
    ) == [("bad_value",)]


def test_update_that_lowers_score_promotes_next_best_match(
    spark, tmp_path, stop_after_publishing
):
    training_works = [
        {"work_id": work_id, "tags": tags}
        for work_id, tags in enumerate([["Angst", "Fluff"], ["Gore"]] * 2, 1)
    ]
    model = train(make_tables(spark, training_works), str(tmp_path / "model"))
    seeds_df = make_df(spark, {"work_id": "bigint"}, [(1,), (2,)])

    def run_matching(top_n: int = 1) -> list[tuple]:
        stream_df = stream_parquet(
            spark, str(tmp_path / "in"), schemas.RAW_WRITE_SCHEMA
        )
        matches_df = matches.match_new_works(
            stream_df, model, seeds_df, str(tmp_path / "out"), top_n
        )
        return collect_sorted_rows(matches_df, "seed_id", "work_id")

    tags_by_work_id = {3: "Angst,Fluff", 10: "Angst,Fluff", 11: "Angst", 12: "Gore"}
    first_batch = [
        write(work_id, 5, tags=tags) for work_id, tags in tags_by_work_id.items()
    ]
    save(tmp_path / "in" / "0.parquet", schemas.RAW_WRITE_SCHEMA, first_batch)
    stop_after_publishing(run_matching)
    assert run_matching() == [(1, 10), (2, 12)]
    newer_write = write(10, 4, tags="Other")
    stale_write = write(12, 6, tags="Angst,Fluff")
    save(
        tmp_path / "in" / "1.parquet",
        schemas.RAW_WRITE_SCHEMA,
        [newer_write, stale_write],
    )
    assert run_matching() == [(1, 11), (2, 12)]
    with pytest.raises(ValueError, match="another model or top_n"):
        run_matching(top_n=2)


@pytest.fixture(scope="module")
def scores(export_folder):
    return {
        "lexical": brute_force.cosines(brute_force.features(export_folder)),
        "semantic": brute_force.cosines(brute_force.vectors(export_folder)),
    }


@pytest.fixture(scope="module")
def answerable(export_folder, scores):
    distinct_requests_sql = "SELECT DISTINCT request_id, recommender, work_id, coalesce(top_n, 10) FROM work_requests"
    request_rows = (
        tuple(row.values())
        for row in run_sql(distinct_requests_sql, export_folder)
        .sort_by("request_id")
        .to_pylist()
    )
    return [
        row
        for row in request_rows
        if row[1] in scores and row[2] in scores[row[1]].index and row[3] > 0
    ]


@pytest.fixture(scope="module")
def recommenders(spark, export_folder):
    export = ExportReader(spark, export_folder)
    return {
        "lexical": train_scratch_model(export).recommender,
        "semantic": semantic_recommender(export.read("work_vectors")),
    }


def test_recommender_responses_match_brute_force(
    spark, export_folder, tmp_path, scores, answerable, recommenders
):
    stream_df = ExportReader(spark, export_folder).stream("work_requests")
    result = requests.process_requests(stream_df, recommenders, str(tmp_path))
    assert collect_sorted_rows(result.read("answers")) == [
        (request_id, name, seed_id, rank, work_id, pytest.approx(score))
        for request_id, name, seed_id, top_n in answerable
        for rank, (work_id, score) in enumerate(
            brute_force.best(scores[name], seed_id, top_n).items(), 1
        )
    ]


def test_both_indexes_meet_recall_threshold_on_exported_requests(
    spark, export_folder, scores, answerable
):
    answers_pdf = streams.stream_answer_requests(spark, export_folder).toPandas()
    assert set(answers_pdf.request_id) == {request_id for request_id, *_ in answerable}
    for recommender, exact_scores in scores.items():
        request_rows = [
            (request_id, seed_id, top_n)
            for request_id, name, seed_id, top_n in answerable
            if name == recommender
        ]
        recalls = [
            brute_force.validate_and_compute_recall(
                answers_pdf[answers_pdf.request_id == request_id],
                exact_scores,
                {seed_id: n},
            )
            for request_id, seed_id, n in request_rows
        ]
        assert (
            np.average(recalls, weights=[top_n for *_, top_n in request_rows]) >= 0.85
        )


def test_responses_are_independent_of_batching(spark, tmp_path, scores, recommenders):
    for name, recommender in recommenders.items():
        SavedIndex.build(
            recommender.rows,
            str(tmp_path / name),
            measure=recommender.measure,
            top_n=50,
        )
    SavedIndex.build(
        make_points_df(spark, np.random.default_rng(1).normal(size=(4_200, 8))),
        str(tmp_path / "large"),
    )
    measures = {name: recommender.measure for name, recommender in recommenders.items()}
    measures["large"] = measures["semantic"]
    seeds = [(work_id, name) for name in scores for work_id in scores[name].index[:60]]
    seeds += [(work_id, "large") for work_id in range(4_200)]
    request_rows = [
        (i, work_id, name, 1 + i % 12, NOW) for i, (work_id, name) in enumerate(seeds)
    ]

    def process_batches(run_name: str, *batches: list[tuple]) -> list[tuple]:
        for batch_id, batch in enumerate(batches):
            save(
                tmp_path / run_name / f"{batch_id}.parquet",
                schemas.REQUEST_SCHEMA,
                batch,
            )
            indexes = {
                name: SavedIndex.load(spark, str(tmp_path / name), measures[name])
                for name in measures
            }
            stream_df = stream_parquet(
                spark, str(tmp_path / run_name), schemas.REQUEST_SCHEMA
            )
            result = requests.process_requests(
                stream_df, indexes, str(tmp_path / f"{run_name}-answers")
            )
        return collect_sorted_rows(
            result.read("answers").where("request_id >= 0"),
            "request_id",
            "rank",
            "work_id",
        )

    rows_with_large_top_n = [*request_rows, (-1, 0, "large", 2**31 - 1, NOW)]
    assert process_batches("together", rows_with_large_top_n) == process_batches(
        "apart", request_rows[::2], request_rows[1::2]
    )


def test_index_serves_request_burst_exactly_once(
    spark, tmp_path, stop_after_publishing
):
    vectors = np.random.default_rng(10).normal(size=(600, 5))
    indexes = {
        "semantic": SavedIndex.build(
            make_points_df(spark, vectors), str(tmp_path / "index"), top_n=50
        )
    }

    def run_stream():
        stream_df = stream_parquet(
            spark, str(tmp_path / "in"), schemas.REQUEST_SCHEMA, files_per_batch=1
        )
        return requests.process_requests(stream_df, indexes, str(tmp_path / "out"))

    top_n_by_seed = {seed_id: 1 + seed_id % 50 for seed_id in range(200)} | {
        200: 1_000,
        201: 1_001,
    }
    valid_requests = [
        (seed_id, seed_id, "semantic", top_n, NOW)
        for seed_id, top_n in top_n_by_seed.items()
    ]
    invalid_requests = [
        (-4, 1, "Semantic", 1, NOW),
        (-3, 1, "semantic", 0, NOW),
        (-2, None, "semantic", 1, NOW),
        (-1, 999, "semantic", 1, NOW),
    ]
    save(
        tmp_path / "in" / "0.parquet",
        schemas.REQUEST_SCHEMA,
        valid_requests[:5] * 2 + invalid_requests,
    )
    stop_after_publishing(run_stream)
    save(
        tmp_path / "in" / "1.parquet",
        schemas.REQUEST_SCHEMA,
        valid_requests[:80] + invalid_requests,
    )
    save(tmp_path / "in" / "2.parquet", schemas.REQUEST_SCHEMA, valid_requests[70:])
    result = run_stream()
    assert (
        brute_force.validate_and_compute_recall(
            result.read("answers").toPandas(),
            brute_force.cosines(vectors),
            top_n_by_seed,
        )
        >= 0.9
    )
    assert collect_sorted_rows(
        result.read("requests").where("reason IS NOT NULL"), "request_id", "reason"
    ) == [
        (-4, "unknown_recommender"),
        (-3, "bad_top_n"),
        (-2, "no_work_id"),
        (-1, "unknown_work"),
    ]
