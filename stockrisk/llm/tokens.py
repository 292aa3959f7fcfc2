"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockrisk.llm.arrays import (
    Batches,
    split_batches_by_text_size,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_binary,
)
from stockrisk.llm.documents import text_or_empty
from stockrisk.llm.words import WORD_SLICE_BYTES, split_words

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 500


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split it into pieces of at most ``max_length`` tokens.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file; executors do not need access to it.
    Set ``by_word`` if the tokenizer drops whitespace and never merges across it. Token ids are then
    cached per distinct word, which gives the same output several times faster.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` encoded as ``ID_TYPE``. A null or empty text produces one piece with only ``eos_id``.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    # Workers reuse broadcast values across tasks, so a word cache stored in this dict persists too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text(encoding="utf-8"), {})
    )

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer_json, worker_state = broadcast.value
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word and not worker_state:
            worker_state["glossary"] = WordTokenCache(
                max(tokenizer.get_vocab().values())
            )
        encode = (
            partial(encode_by_word, glossary=worker_state["glossary"])
            if by_word
            else _encode
        )
        for batch in split_batches_by_text_size(batches, WORD_SLICE_BYTES):
            ids, offsets = encode(tokenizer, batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the per-text offsets."""
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
        for text in texts.tolist()
    ]
    return np.concatenate(ids), lengths_to_offsets([len(text_ids) for text_ids in ids])


class WordTokenCache:
    """Per-worker cache of token ids by word, backed by a hash table that is never resized or copied.

    Each word has two candidate slots. Entries are never evicted, since frequent words tend to appear
    early. A word that does not fit is tokenised again when it recurs.
    """

    def __init__(
        self, max_token_id: int, n_slots: int = 1 << 21, max_ids: int = 8_000_000
    ):
        self._hashes = np.zeros(n_slots, dtype=np.uint64)
        self._lengths = np.zeros(n_slots, dtype=np.int32)
        # Index 0 of the id buffer is reserved so that a start of 0 marks an empty slot.
        self._starts = np.zeros(n_slots, dtype=np.int32)
        self._ids = np.zeros(1 + max_ids, dtype=np.min_scalar_type(max_token_id))
        self._n_used = 1

    def recall(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up word hashes and return the hit mask, the hits' concatenated ids and their token counts."""
        primary_slots, secondary_slots = self._choices(hashes)
        slots = np.where(
            self._hashes[primary_slots] == hashes, primary_slots, secondary_slots
        )
        is_hit = (self._hashes[slots] == hashes) & (self._starts[slots] > 0)
        starts = self._starts[slots[is_hit]]
        lengths = self._lengths[slots[is_hit]]
        return is_hit, self._ids[expand_ranges(starts, lengths)], lengths

    def learn(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Insert words where capacity allows. The words must be distinct and not already cached."""
        offsets = self._n_used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            return
        self._ids[self._n_used : offsets[-1]] = ids
        self._n_used = offsets[-1]
        pending = np.arange(len(hashes))
        for slots in self._choices(hashes):
            candidates = pending[self._starts[slots[pending]] == 0]
            target_slots, first_indices = np.unique(
                slots[candidates], return_index=True
            )
            to_insert = candidates[first_indices]
            self._hashes[target_slots], self._starts[target_slots] = (
                hashes[to_insert],
                offsets[to_insert],
            )
            self._lengths[target_slots] = lengths[to_insert]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]

    def _choices(self, hashes: np.ndarray) -> list[np.ndarray]:
        return [
            (hash_bits % len(self._hashes)).view(np.int64)
            for hash_bits in (hashes, hashes >> 32)
        ]


def encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, glossary: WordTokenCache
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word using the cache, returning concatenated token ids and per-text offsets."""
    words = split_words(texts)
    vocabulary = words.vocabulary()
    is_hit, cached_ids, cached_lengths = glossary.recall(vocabulary.hashes)
    new_ids, new_lengths = _encode_words(
        tokenizer, list(compress(vocabulary.spellings(), (~is_hit).tolist()))
    )
    glossary.learn(vocabulary.hashes[~is_hit], new_ids, new_lengths)

    ids = np.concatenate([cached_ids, new_ids])
    lengths = np.concatenate([cached_lengths, new_lengths])
    indices = (
        np.where(is_hit, is_hit.cumsum(), len(cached_lengths) + (~is_hit).cumsum()) - 1
    )[vocabulary.codes]
    starts = lengths_to_offsets(lengths)[indices]
    lengths = lengths[indices]
    return (
        ids[expand_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[words.offsets],
    )


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count of each word."""
    ids = [np.empty(0, ID_TYPE)]
    lengths = np.zeros(len(words), dtype=np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        np.add.at(lengths, start + np.array(encoding.word_ids, dtype=np.int64), 1)
    return np.concatenate(ids), lengths


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    doc = lengths_to_segment_ids(n_pieces)
    starts = expand_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
    lengths = np.minimum(doc_lengths[doc] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc],
            "ids": to_binary(ids, lengths_to_offsets(lengths)),
        }
    )
