import random
from collections import Counter
from itertools import combinations

import pytest

from talekin.llm import queries
from talekin.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force(docs, items):
    for doc_id, words in enumerate(docs):
        for item_id, item in enumerate(items):
            for offset in range(-len(item), len(words)) if len(item) >= 8 else ():
                aligned = range(max(offset, 0), min(offset + len(item), len(words)))
                matches = [pos for pos in aligned if words[pos] == item[pos - offset]]
                windows = (
                    [pos for pos in matches if start <= pos < start + 13]
                    for start in matches
                )
                overlap = {
                    pos
                    for window in windows
                    if len(window) >= min(11, len(item))
                    for pos in window
                }
                if overlap:
                    yield doc_id, item_id, min(overlap), max(overlap), min(
                        overlap
                    ) - offset, len(overlap)


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(masks=("1111101", "1011000111"), block_words=60)],
)
def test_overlaps_match_brute_force_across_masks_and_block_sizes(spark, rule):
    rng = random.Random(2)
    items = [
        generate_words(seed, length, vocabulary=3)
        for seed, length in enumerate([7, 8, 10, 11, 12, 13, 30, 45])
    ]
    docs = []
    for seed in range(80):
        passage = [
            word if rng.random() > 0.12 else "other" for word in rng.choice(items)
        ]
        docs.append(
            generate_words(100 + seed, seed % 9, 3)
            + passage[seed % 3 :]
            + generate_words(200 + seed, seed % 5, 3)
        )
    doc_texts, item_texts = (
        [" ".join(words) for words in texts] for texts in (docs, items)
    )
    overlaps = find_overlaps(
        documents(spark, doc_texts), benchmark(spark, item_texts), rule
    )
    expected = sorted(brute_force(docs, items))
    assert len(expected) > 20 and sorted(map(tuple, overlaps.collect())) == expected


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        " ".join("other" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    ]
    overlaps = find_overlaps(documents(spark, docs), benchmark(spark, [" ".join(item)]))
    assert sorted(row.doc_id for row in overlaps.collect()) == list(range(78))


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapRule(masks=("1111111",))


def test_handles_edge_case_rows(spark):
    passage, short, long = (
        " ".join(generate_words(seed, length))
        for seed, length in enumerate([20, 9, 300_000], 1)
    )
    items = benchmark(
        spark,
        [(1, passage), (1, passage), (2, passage), (None, short), (3, None), (4, "")],
    )
    contaminated_rows = [
        (10, passage.upper().replace(" ", ", ")),
        (11, f"{long} {passage}"),
        (None, passage),
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        *contaminated_rows,
        contaminated_rows[0],
        (12, short),
        (13, f"{passage} " * 2000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "item_id words seed place contaminated listed"
    )
    flagged = flag_contaminated(
        docs, with_conflicting_columns(items, "doc_id item words")
    ).collect()
    assert Counter(
        (row.doc_id, row.contaminated, tuple(row.item_ids), row.longest_overlap)
        for row in flagged
    ) == {
        **{(doc_id, False, (), 0): 1 for doc_id in range(len(EDGE_CASE_TEXTS))},
        **{
            (doc_id, True, (1, 2), 20): 1 + (doc_id == 10)
            for doc_id in (10, 11, 13, None)
        },
        (12, True, (), 9): 1,
    }
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_TEXTS
    )


def test_handles_empty_inputs(spark):
    passage = [" ".join(generate_words(1, 20))]
    assert flag_contaminated(documents(spark, []), benchmark(spark, passage)).isEmpty()
    assert (
        not flag_contaminated(documents(spark, passage), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_query_flags_documents_containing_benchmark_items(spark, export_folder):
    items = [
        row.text
        for row in queries.read_table(spark, export_folder, "benchmark").collect()
    ]
    docs = queries.read_table(spark, export_folder, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, export_folder)
        .where("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )
