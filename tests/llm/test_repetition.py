from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from talekin.llm import queries, queries_sql
from talekin.llm.repetition import RepetitionLimits, evaluate_repetition
from talekin.llm.suffix_array import build_suffix_arrays
from talekin.llm.words import Lists, sizes_to_bounds
from tests.comparing import assert_same_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
)


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_naive_sort(sequences):
    token_lists = Lists(
        np.array(sum(sequences, []), np.int32),
        sizes_to_bounds([len(seq) for seq in sequences]),
    )
    suffixes = sorted(
        ([seq_index, *seq[start:]], token_lists.bounds[seq_index] + start)
        for seq_index, seq in enumerate(sequences)
        for start in range(len(seq))
    )
    suffix_array, lcp = build_suffix_arrays(token_lists)
    assert suffix_array.tolist() == [offset for _, offset in suffixes]
    assert lcp[1:].tolist() == [
        len(commonprefix([left[0], right[0]])[1:]) for left, right in pairwise(suffixes)
    ]


def test_spans_cover_every_occurrence_in_code_points(spark):
    text = "😀 é b c | é\nb  c d | b c d"
    [row] = evaluate_repetition(
        documents(spark, [text]), RepetitionLimits(min_repeat=3)
    ).collect()
    assert [text[span.start : span.end] for span in row.repeats] == [
        "é b c",
        "é\nb  c d",
        "b c d",
    ]
    assert (
        row.n_repeat_words,
        row.repeat_chars,
        row.longest_repeat,
        row.n_symbols,
    ) == (10, 10, 3, 2)


def test_each_limit_rejects_independently(spark):
    def make_repeated_text(repeat_length, gap_length):
        return " ".join(
            [
                *generate_words(1, repeat_length),
                *generate_words(2, gap_length),
                *generate_words(1, repeat_length),
            ]
        )

    rows_by_id = collect_by_doc_id(
        evaluate_repetition(
            documents(
                spark,
                [
                    make_repeated_text(100, 900),
                    make_repeated_text(101, 900),
                    make_repeated_text(20, 60),
                ],
            )
        )
    )
    assert [
        (row["kept"], row["longest_repeat"]) for _, row in sorted(rows_by_id.items())
    ] == [
        (True, 100),
        (False, 101),
        (False, 20),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        "la " * 1_000_000,
        (None, "x"),
        *[(50, " ".join(generate_words(3, 30)))] * 2,
    ]
    result = evaluate_repetition(
        with_conflicting_columns(
            documents(spark, rows).coalesce(1), "kept n_words repeats other"
        )
    )
    rows_by_id = collect_by_doc_id(result)
    assert (
        result.count() == len(rows)
        and rows_by_id[50]["n_repeat_words"] == 0
        and rows_by_id[None]["other"] == "clash"
    )
    for blank_id in range(3):
        assert [
            rows_by_id[blank_id][name]
            for name in ("n_words", "n_dup_lines", "repeats", "kept")
        ] == [0, 0, [], True]
    assert (rows_by_id[7]["longest_repeat"], rows_by_id[7]["covered_fraction"]) == (
        999_999,
        1,
    )
    assert evaluate_repetition(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, export_folder, tmp_path):
    synthetic_texts = [
        " ".join(generate_words(seed, 60, vocabulary=2)) for seed in range(40)
    ] + ["a\n \n \na\nA\na \n\u00a0\n\u00a0"]
    documents(spark, EDGE_CASE_TEXTS + synthetic_texts).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    for folder in (export_folder, str(tmp_path)):
        expected = run_sql(queries_sql.REPETITION_COUNTS_SQL, folder)
        result = queries.repetition_quality(spark, folder)
        assert_same_rows(result.select(expected.column_names).toArrow(), expected)
        assert result.where("base_failed AND kept").isEmpty()
