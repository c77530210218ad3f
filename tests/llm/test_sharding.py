import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from talekin.llm import queries
from talekin.llm.sharding import (
    assign_slots,
    equal_shard_weights,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)


def assert_contiguous_slots(rows):
    for shard, size in Counter(row["shard"] for row in rows).items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(size)
        )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        spark.range(40_000)
        .groupBy(shard_for_key(F.col("id"), {0: 1, 1: 1, 5: 2, 9: 4}))
        .count()
        .collect()
    )
    assert sizes == pytest.approx({0: 5_000, 1: 5_000, 5: 10_000, 9: 20_000}, rel=0.05)


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    records = spark.range(18_000).toDF("doc_id")
    moves = find_shard_moves(
        records, equal_shard_weights(8), equal_shard_weights(9)
    ).collect()
    assert {row.new_shard for row in moves} == {8} and len(moves) == pytest.approx(
        2_000, rel=0.1
    )
    assert {
        row.shard
        for row in find_shard_moves(
            records, equal_shard_weights(3), {0: 1, 2: 1}
        ).collect()
    } == {1}
    assert {
        row.new_shard
        for row in find_shard_moves(
            records, equal_shard_weights(3), {0: 1, 1: 3, 2: 1}
        ).collect()
    } == {1}


def test_int_and_bigint_keys_map_to_same_shard(spark):
    int_shard, bigint_shard = (
        shard_for_key(F.col("id").cast(dtype), equal_shard_weights(8))
        for dtype in ("int", "bigint")
    )
    assert spark.range(500).where(int_shard != bigint_shard).isEmpty()


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *[(None, "no id")] * 3,
        *[(77, "again")] * 40,
    ]
    records = with_conflicting_columns(
        documents(spark, rows), "shard slot key tie record rank slice place first"
    )
    assignments = assign_slots(records, equal_shard_weights(3)).toArrow().to_pylist()
    assert len(assignments) == len(rows) and {row["rank"] for row in assignments} == {
        "clash"
    }
    assert len({row["shard"] for row in assignments if row["doc_id"] is None}) == 1
    assert_contiguous_slots(assignments)
    assert assign_slots(documents(spark, []), equal_shard_weights(3)).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), weights)


def test_written_shards_contain_every_record_once(spark, tmp_path):
    records = documents(spark, EDGE_CASE_TEXTS)
    write_shards(records, equal_shard_weights(2), str(tmp_path / "shards"))
    expected = assign_slots(records, equal_shard_weights(2)).drop("slot")
    assert collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_by_doc_id(expected)


def test_query_computes_checksum_for_every_document(spark, export_folder):
    result = collect_by_doc_id(queries.shard_assignments(spark, export_folder))
    assert_contiguous_slots(result.values())
    for document in pq.read_table(f"{export_folder}/documents.parquet").to_pylist():
        row = result.pop(document["doc_id"])
        encoded = document["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(encoded) + 1,
            zlib.crc32(encoded),
            "key",
        )
        assert row["shard"] in range(8) and row["grown_shard"] in (row["shard"], 8)
    assert not result


def test_null_and_empty_text_have_same_size_and_checksum(spark, tmp_path):
    documents(spark, [None, ""]).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        queries.shard_assignments(spark, str(tmp_path))
        .select("size", "text_crc32")
        .collect()
        == [(1, 0)] * 2
    )
