import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockrisk.llm.arrays import iter_sorted_blocks, rebatch_by_key
from stockrisk.llm.words import LETTERS, split_normalised_words, split_words
from tests.llm.corpus import words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaab \t\n\x0b\x00\x1cé漢 ", max_size=60), max_size=6))
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(texts, pa.string()))
    vocabulary = words.vocabulary()
    expected = [word for text in texts for word in words_of(text)]
    assert [vocabulary.spellings()[code] for code in vocabulary.codes] == expected
    assert len(vocabulary) == len(set(expected))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


def test_vocabulary_distinguishes_long_words_differing_at_any_position():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(split_words(pa.array([" ".join(variants)])).vocabulary()) == 41


def test_character_ngrams_include_but_do_not_cross_word_boundaries():
    vocabulary = split_words(pa.array(["éb xéb"])).vocabulary()
    (trigram_word_ids, hashes), (fivegram_word_ids, _) = vocabulary.character_ngrams(
        [3, 5]
    )
    assert trigram_word_ids.tolist() == [0, 0, 1, 1, 1]
    assert hashes[1] == hashes[4] and len(np.unique(hashes)) == 4
    assert fivegram_word_ids.tolist() == [1]


def test_normalisation_lowercases_and_strips_unicode_punctuation():
    words = split_normalised_words(pa.array(["«Élan»—ДОМ, x2y z"]), LETTERS)
    assert words.vocabulary().spellings() == ["élan", "дом", "x", "y", "z"]


def test_rebatch_by_key_never_splits_key_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 5],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=12), max_size=5), st.integers(1, 7)
)
def test_sorted_blocks_contain_each_input_element_exactly_once(chunks, block_size):
    values = [value for chunk in chunks for value in chunk]
    expected = [
        sorted(values[start : start + block_size])
        for start in range(0, len(values), block_size)
    ]
    blocks = iter_sorted_blocks(
        (np.array(chunk, np.uint64) for chunk in chunks), block_size
    )
    assert [block.tolist() for block in blocks] == expected
