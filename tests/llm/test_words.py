import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from talekin.llm.words import (
    pad_with_spaces,
    hash_words,
    hash_words_and_stems,
    build_shingle_sets,
)
from tests.llm.making import words_of

texts = st.lists(st.none() | st.text("ab\x00é \n\x0b\x1c", max_size=60), max_size=6)


@given(texts)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(batch):
    hashes = hash_words(pad_with_spaces(pa.array(["cut off", *batch], pa.string())[1:]))
    words = [word for text in batch for word in words_of(text)]
    assert hashes.sizes.tolist() == [len(words_of(text)) for text in batch]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(texts, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_set_sizes_match_python_sets(batch, width):
    shingle_sets = build_shingle_sets(
        hash_words(pad_with_spaces(pa.array(batch, pa.string()))), width
    )
    for size, words in zip(shingle_sets.sizes, map(words_of, batch), strict=True):
        shingles = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        assert size == len(shingles - {()})


@given(
    st.lists(st.none() | st.text("aé中😀 ", max_size=40), max_size=6), st.integers(1, 5)
)
@settings(deadline=None, database=None)
def test_stems_use_character_length_and_never_collide_with_words(batch, stem_length):
    hashes = hash_words_and_stems(
        pad_with_spaces(pa.array(batch, pa.string())), stem_length
    )
    pairs = [
        [[(word, 0), (word[:stem_length], 1)] for word in words_of(text)]
        for text in batch
    ]
    terms = [
        [
            term
            for pair in doc_pairs
            for term in pair
            if not term[1] or len(term[0]) == stem_length
        ]
        for doc_pairs in pairs
    ]
    flat_terms = [term for doc_terms in terms for term in doc_terms]
    assert hashes.sizes.tolist() == list(map(len, terms))
    assert (hashes.values % 2).tolist() == [is_stem for _, is_stem in flat_terms]
    assert (
        len(set(zip(flat_terms, hashes.values)))
        == len(set(flat_terms))
        == len(set(hashes.values))
    )
