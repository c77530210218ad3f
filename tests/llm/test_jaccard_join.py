import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from talekin.llm import jaccard_join as joining
from talekin.llm import queries, queries_sql
from talekin.llm.jaccard_candidates import JoinSettings
from talekin.llm.jaccard_join import drop_near_duplicates, jaccard_join
from talekin.llm.part_enum import sign
from talekin.llm.set_overlaps import intersection_sizes
from talekin.llm.words import Lists, sizes_to_bounds
from tests.comparing import assert_same_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
    words_of,
)


def as_lists(sets):
    return Lists(
        np.concatenate(sets).astype(np.uint64),
        sizes_to_bounds([len(elements) for elements in sets]),
    )


def brute_force(texts, width, percent):
    sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    components, degrees = list(range(len(sets))), Counter()
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            degrees.update([a, b])
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]


@pytest.mark.parametrize("percent", [70, 75, 90, 100])
@pytest.mark.parametrize(
    "domain", [1 << 64, 1 << 40], ids=["spread", "all in one part"]
)
def test_sets_at_threshold_share_required_signatures(percent, domain):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 300), 1024, 1365, 5000]:
        elements = rng.integers(domain, size=union_size, dtype=np.uint64)
        diff_size = union_size - -(-percent * union_size // 100)
        for offset in {0, diff_size // 2, diff_size}:
            pair = as_lists(
                [elements[offset:], elements[: union_size - diff_size + offset]]
            )
            is_candidate = False
            for sets, signatures, required_counts in sign(pair, percent):
                if len(sets) == 2:
                    shared = np.intersect1d(
                        *np.split(signatures.values, signatures.bounds[1:2])
                    )
                    is_candidate |= len(shared) >= required_counts.max()
            assert is_candidate, (union_size, offset)


def test_intersection_sizes_count_rare_and_common_elements():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(np.append(rng.integers(20, size=9), rng.integers(4000, size=30)))
        for _ in range(150)
    ]
    sizes = intersection_sizes(as_lists(sets[:90]), as_lists(sets[60:]))
    assert sizes.tolist() == [
        [len(np.intersect1d(left, right)) for right in sets[60:]] for left in sets[:90]
    ]


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(width=2, percent=80, chunk_sets=16)]
)
def test_clusters_chains_and_shared_passages_match_brute_force(spark, settings):
    rng = random.Random(5)
    texts = list(EDGE_CASE_TEXTS)
    cluster_specs = [
        (2, 3),
        (7, 6),
        (11, 8),
        (20, 8),
        (36, 9),
        (68, 9),
        (150, 120),
        (520, 9),
    ]
    for seed, (length, num_copies) in enumerate(cluster_specs):
        for _ in range(num_copies):
            words = generate_words(seed, length)[: rng.randint(3 * length // 4, length)]
            for _ in range(rng.randint(0, length // 30)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(
                rng.choice([" ", "\n"]).join(words).replace("w", rng.choice("wW"))
            )
    texts += [
        " ".join(generate_words(99, 900)[start : start + 100])
        for start in range(0, 800, 10)
    ]
    texts += [
        " ".join(generate_words(98, 60) + generate_words(200 + extra, extra // 2))
        for extra in range(100)
    ]
    texts += [" ".join(generate_words(97, 40))] * 100 + ["a b " * 30, "b a " * 9]
    rng.shuffle(texts)
    docs = documents(spark, texts).repartition(5)
    expected = brute_force(texts, settings.width, settings.percent)
    assert (
        sorted(map(tuple, jaccard_join(docs, settings, count_links=True).collect()))
        == expected
    )
    assert sorted(map(tuple, jaccard_join(docs, settings).collect())) == [
        row[:3] for row in expected
    ]


def test_near_duplicate_cluster_needs_constant_comparisons_per_document(
    spark, monkeypatch
):
    original_compare = joining._compare
    tile_counts = []

    def compare_spy(texts, planned, settings):
        tile_counts.append(planned.selectExpr("sum(size(tiles))").first()[0])
        return original_compare(texts, planned, settings)

    monkeypatch.setattr(joining, "_compare", compare_spy)
    near_duplicates = [
        " ".join([*generate_words(1, 100), f"copy{number}"]) for number in range(3_000)
    ]
    below_threshold = " ".join(generate_words(1, 86) + generate_words(2, 16))
    result = jaccard_join(
        documents(spark, [*near_duplicates, below_threshold]),
        JoinSettings(chunk_sets=32),
    )
    assert Counter(row.component_id for row in result.collect()) == {0: 3_000, 3_000: 1}
    assert len(tile_counts) == 2 and sum(tile_counts) < 3.1 * len(near_duplicates)


def test_handles_edge_case_rows(spark):
    words = generate_words(1, 400_000)
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (9, "A  B"),
        (None, "a b"),
        (1, None),
        (2, None),
        (1 << 62, " ".join(words)),
    ]
    rows += [(7, " ".join(words[:330_000])), (8, " ".join(words[:100_000]))]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_shingles component_id high key count"
    )
    assert Counter(
        tuple(row) for row in jaccard_join(docs, count_links=True).collect()
    ) == {
        (-5, 1, -5, 1): 2,
        (9, 1, -5, 1): 1,
        (None, 1, None, 0): 1,
        (1, 0, 1, 0): 1,
        (2, 0, 2, 0): 1,
        (1 << 62, 399_996, 7, 1): 1,
        (7, 329_996, 7, 1): 1,
        (8, 99_996, 8, 0): 1,
    }


def test_id_with_two_texts_merges_their_components(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (2, "b"), (3, "a"), (3, "b"), (None, "a")]),
        "component_id",
    )
    assert set(map(tuple, drop_near_duplicates(docs).collect())) == {
        (1, "a", "clash"),
        (None, "a", "clash"),
    }


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, export_folder):
    expected = run_sql(queries_sql.SHINGLE_COMPONENTS_SQL, export_folder)
    assert_same_rows(
        queries.jaccard_groups(spark, export_folder).toArrow(),
        expected.drop_columns("n_links"),
    )
    with_link_counts = jaccard_join(
        queries.read_table(spark, export_folder, "documents"), count_links=True
    )
    assert_same_rows(with_link_counts.toArrow(), expected)
