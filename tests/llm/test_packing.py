import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockrisk.llm import queries
from stockrisk.llm.packing import assemble_sequences, first_fit, pack_pieces
from stockrisk.llm.tokens import (
    ID_TYPE,
    WordTokenCache,
    encode_by_word,
    tokenize_into_pieces,
)
from stockrisk.sources.layers import read_table
from tests.llm.corpus import Rows, to_multiset, make_documents_df, make_edge_case_rows

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long"


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(
    rows: Rows, tokenizer_path: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            chunks.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    return chunks


def get_sequence_lengths(packed_chunks: list) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(
        packed_chunks, key=lambda chunk: (chunk.offset, chunk.length or 0)
    ):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length or 0
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=50))
def test_first_fit_tournament_tree_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert list(zip(*first_fit(sizes, 20))) == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    rows = make_edge_case_rows() + [
        (30, "it 's it's a<|endoftext|>b 12.5 ΟΔΟΣ ́x   \x85")
    ]
    chunks_df = tokenize_into_pieces(
        make_documents_df(spark, rows, clashing=True),
        get_tokenizer_path(name),
        64,
        2,
        by_word,
    )
    assert to_multiset(chunks_df, "*") == to_multiset(
        compute_expected_chunks(rows, get_tokenizer_path(name), 64)
    )


@pytest.mark.parametrize(
    ("n_slots", "max_ids"), [(7, 100_000), (1_000, 300), (100_000, 1_000_000)]
)
def test_cache_collisions_and_overflow_do_not_change_token_ids(n_slots, max_ids):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    cache = WordTokenCache(tokenizer.get_vocab_size(), n_slots, max_ids)
    for text in [text or "" for _, text in make_edge_case_rows()] * 2:
        ids, offsets = encode_by_word(tokenizer, pa.array([text]), cache)
        assert ids.dtype == ID_TYPE and offsets.tolist() == [0, len(ids)]
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_assembled_sequences_preserve_all_chunks(spark):
    rows = [row for row in make_edge_case_rows() if row[0] != 17]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, rows), get_tokenizer_path(), 100, 2
        ),
        100,
        8,
    )
    recovered_chunks = []
    for sequence in assemble_sequences(packed_df, 100, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert set(ids[sequence.n_tokens :]) <= {7}
        recovered_chunks += [
            (doc_id, start, ids[offset:][:length].tobytes())
            for offset, doc_id, start, length in sequence.pieces
        ]
    expected_chunks = compute_expected_chunks(rows, get_tokenizer_path(), 100)
    assert to_multiset(recovered_chunks) == to_multiset(
        (doc_id, start, ids) for doc_id, start, *_, ids in expected_chunks
    )


def test_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    chunk_lengths = [
        min(int(rng.lognormvariate(6.5, 1)) + 1, 4096) for _ in range(4_000)
    ]
    chunks_df = spark.createDataFrame(
        [(n, 0, length, length) for n, length in enumerate(chunk_lengths)], CHUNK_SCHEMA
    )
    packed_chunks = pack_pieces(chunks_df, 4096, pieces_per_group=1_000).collect()
    sequence_lengths = get_sequence_lengths(packed_chunks)
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) == sum(
        chunk_lengths
    ) > 0.99 * 4096 * len(sequence_lengths)
    assert to_multiset(
        pack_pieces(chunks_df.repartition(3), 4096, pieces_per_group=1_000), "*"
    ) == to_multiset(packed_chunks)


def test_handles_duplicate_null_empty_and_oversized_input(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 3, 3)] * 100 + [(None, None, None, None)], CHUNK_SCHEMA
    )
    packed_chunks = pack_pieces(chunks_df, 10, pieces_per_group=5).collect()
    assert len(packed_chunks) == 101 and max(get_sequence_lengths(packed_chunks)) == 9
    assert pack_pieces(chunks_df.limit(0), 10).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([11], 10)


def test_packs_sample_documents(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*chunk, zlib.crc32(ids), doc_tokens)
        for *chunk, doc_tokens, ids in compute_expected_chunks(
            rows, get_tokenizer_path(), 4096
        )
    ]
    packed_chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert to_multiset(chunk[:5] for chunk in packed_chunks) == to_multiset(expected)
    sequence_lengths = get_sequence_lengths(packed_chunks)
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) // 4096 + 2
    )
