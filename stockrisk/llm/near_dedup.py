"""Near-duplicate detection by an exact Jaccard join on word shingles, without materializing document pairs.

1. Identical shingle sets are deduplicated before the join and weighted by their number of copies.
2. Each set indexes a prefix of its rarest shingles. Highly similar sets usually share one of these,
   which becomes their blocking key (``family``). Sets with the same key and size share index entries,
   so a thousand variants of a page do not lengthen any posting list.
3. Probing the posting lists with positional filtering finds the candidate blocks for each set.
   Each block is then merged into its largest candidate, so that large blocks absorb their outliers.
4. Each block pair is compared in one task, or in a grid of tasks if the blocks are large. A task counts
   the overlaps of one set and derives those of similar sets from them. It emits each set's link count,
   and one edge per set that preserves the connected components.

Blocking and frequencies affect only the cost. Every linked pair is found, in exactly one task.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from stockrisk.llm.arrays import (
    Batches,
    split_batches_by_text_size,
    columns_to_numpy,
    lengths_to_offsets,
    run_starts,
    rebatch_by_key,
)
from stockrisk.llm.components import connected_components
from stockrisk.llm.documents import (
    DOC_KEY,
    keep_representatives,
    key_columns,
    prepare_lookup,
    text_or_empty,
)
from stockrisk.llm.set_relations import JaccardBounds, OverlapIndex, probe_lists
from stockrisk.llm.shingles import (
    FIRST_FREQUENT_TOKEN,
    frequency_levels,
    ordered_tokens,
    shingle_sets,
)
from stockrisk.llm.words import WORD_SLICE_BYTES
from stockrisk.operators.groups import repartition_by_keys
from stockrisk.sources.scratch import materialize_as_parquet

# Approximate maximum number of shingles per sub-block (``team``) when two blocks are compared.
SHINGLES_PER_TEAM = 1_000_000

# Identifies one comparison of a left (``home``) and a right (``away``) sub-block, which may be the same.
_BLOCK_PAIR_KEYS = ["home_family", "home_team", "away_family", "away_team"]


def link_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Sets come from :func:`stockrisk.llm.shingles.shingle_sets`. A text without words is never linked,
    even to a duplicate of its own row; other duplicate rows are linked to each other.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component, null only if all those ids are) and ``n_links`` (directly linked documents).
    """
    linked = _cluster_documents(docs, threshold, n_words)
    return linked.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component found by :func:`link_near_duplicates`."""
    linked = _cluster_documents(docs, threshold, n_words).filter(col("n_links") > 0)
    is_representative = struct(*DOC_KEY) == struct(
        *(col("first")[name].alias(name) for name in DOC_KEY)
    )
    return keep_representatives(docs, linked.withColumn("chosen", is_representative))


def _cluster_documents(docs: DataFrame, threshold: float, n_words: int) -> DataFrame:
    """Return each row's key, id, set size, link count and component representative (``first``)."""
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and n_words at least 1"
        )
    bounds = JaccardBounds(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(
        *key_columns(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    signatures = materialize_as_parquet(_compute_set_signatures(texts, n_words, bounds))

    row_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", *DOC_KEY)
    sets = signatures.filter(col("size") > 0).groupBy("digest", "family", "size")
    sets = materialize_as_parquet(
        sets.agg(F.min(row_key).alias("first"), count("*").alias("copies"))
    )
    candidates = materialize_as_parquet(
        _assign_candidate_blocks(
            sets, materialize_as_parquet(_find_candidate_blocks(signatures, bounds))
        )
    )
    edges = materialize_as_parquet(
        _compare_block_pairs(texts, candidates, n_words, bounds)
    )

    labels = connected_components(
        edges.select(col("digest").alias("a"), col("root").alias("b"))
    )
    link_counts = edges.groupBy("digest").agg(F.sum("n_links").alias("n_other_links"))
    labelled = materialize_as_parquet(
        sets.join(labels.toDF("digest", "label"), "digest").select(
            "digest", "label", "first"
        )
    )
    # Materializing one side gives the join its own shuffles, so Spark can split a skewed component or set.
    representatives = materialize_as_parquet(
        labelled.groupBy("label").agg(F.min("first").alias("component_first"))
    )
    linked = (
        labelled.join(representatives, "label")
        .select("digest", "component_first")
        .join(link_counts, "digest")
    )
    set_results = materialize_as_parquet(
        sets.select("digest", "first", "copies").join(linked, "digest", "left")
    )
    return signatures.join(set_results, "digest", "left").select(
        *DOC_KEY,
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_first", "first", row_key).alias("first"),
        (coalesce("copies", lit(1)) - 1 + coalesce("n_other_links", lit(0))).alias(
            "n_links"
        ),
    )


def _compute_set_signatures(
    texts: DataFrame, n_words: int, bounds: JaccardBounds
) -> DataFrame:
    """Compute the digest, size, indexed prefix and blocking key of each row's shingle set."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        frequency_levels(texts, n_words)
    )

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, WORD_SLICE_BYTES):
            sets = shingle_sets(batch["text"], n_words)
            sizes = np.array([len(shingles) for shingles in sets])
            lengths = bounds.prefix_length(sizes)
            prefixes = [
                ordered_tokens(shingles, broadcast_levels.value)[:n]
                for shingles, n in zip(sets, lengths)
            ]
            signatures = {
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": sizes,
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths), np.concatenate(prefixes)
                ),
                "family": [_get_blocking_key(prefix) for prefix in prefixes],
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*DOC_KEY, "doc_id")} | signatures
            )

    signature_schema = "digest binary, size long, prefix array<long>, family long"
    return texts.mapInArrow(
        compute_signatures, f"_id long, _check long, doc_id long, {signature_schema}"
    )


def _get_blocking_key(prefix: np.ndarray) -> int:
    """Return the first token of the frequency level in which the prefix ends.

    For ordinary text this is a MinHash. For one of many variants of a page it is a MinHash of their
    shared content, since a variant's own rare shingles do not fill the prefix.
    """
    if len(prefix) == 0:
        return 0
    return int(
        prefix[prefix.searchsorted(prefix[-1] - prefix[-1] % FIRST_FREQUENT_TOKEN)]
    )


def _find_candidate_blocks(signatures: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """For each ``family`` and ``size``, find every block (``partner``) that may contain a matching set."""
    postings = signatures.select(
        "family", "size", posexplode("prefix").alias("position", "token")
    )
    is_frequent = col("token") >= FIRST_FREQUENT_TOKEN
    merged = postings.filter(is_frequent).groupBy("token", "family", "size")
    merged = merged.agg(F.min("position").alias("position"), count("*").alias("n_rows"))
    inverted_index = (
        postings.filter(~is_frequent).withColumn("n_rows", lit(1)).unionByName(merged)
    )
    shared_postings = (
        inverted_index.repartition("token")
        .sortWithinPartitions("token", "size", "position")
        .withColumn("n_listed", F.sum("n_rows").over(Window.partitionBy("token")))
        .filter(col("n_listed") > 1)
        .sortWithinPartitions("token", "size", "position")
    )

    def probe_index(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "token"):
            token, size, position = columns_to_numpy(batch, "token", "size", "position")
            block, n_rows = columns_to_numpy(batch, "family", "n_rows")
            min_shared_tokens = bounds.quorum(bounds.smallest_partner(size))
            for probe_idx, candidate_idx in probe_lists(token, size, position, bounds):
                is_distinct_pair = (probe_idx != candidate_idx) | (
                    n_rows[probe_idx] > 1
                )
                hits = pa.table(
                    {
                        "entry": probe_idx[is_distinct_pair],
                        "partner": block[candidate_idx[is_distinct_pair]],
                    }
                )
                hits = hits.group_by(hits.column_names, use_threads=False).aggregate([])
                probe_idx, candidate_block = columns_to_numpy(hits, "entry", "partner")
                probe_columns = {
                    "family": block[probe_idx],
                    "size": size[probe_idx],
                    "quorum": min_shared_tokens[probe_idx],
                }
                yield pa.record_batch(probe_columns | {"partner": candidate_block})

    hits = shared_postings.mapInArrow(
        probe_index, "family long, size long, quorum long, partner long"
    )
    shared_tokens = hits.groupBy(*hits.columns).count()
    return shared_tokens.filter(col("count") >= col("quorum")).select(
        "family", "size", "partner"
    )


def _assign_candidate_blocks(sets: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
    """Merge each block into its largest candidate, then pair each set with its candidate blocks (``partner``).

    Without merging, every text in a large block would be shuffled again for each similar outlier set.
    """
    merge_options = candidate_blocks.select(
        "family", explode(array("family", "partner")).alias("host")
    ).distinct()
    merge_options = merge_options.join(
        materialize_as_parquet(sets.groupBy(col("family").alias("host")).count()),
        "host",
    )
    merge_targets = materialize_as_parquet(
        merge_options.groupBy("family").agg(
            F.max(struct("count", "host"))["host"].alias("host")
        )
    )
    remapped = candidate_blocks.join(merge_targets, "family").join(
        merge_targets.toDF("partner", "partner_host"), "partner"
    )
    merged_candidates = remapped.select(
        "family", "size", "host", col("partner_host").alias("partner")
    ).distinct()
    return (
        sets.join(merged_candidates, ["family", "size"])
        .drop("family")
        .withColumnRenamed("host", "family")
    )


def _compare_block_pairs(
    texts: DataFrame, candidates: DataFrame, n_words: int, bounds: JaccardBounds
) -> DataFrame:
    """Return each linked set's ``n_links`` and component ``root`` within each sub-block pair."""
    # Sub-blocks grow in both number and size with the set count, balancing task time against text replication.
    n_sub_blocks = greatest(
        ceil(F.sum("size") / SHINGLES_PER_TEAM), floor(sqrt(count("*")) / 4)
    )
    block_stats = candidates.groupBy("family", "partner").agg(
        n_sub_blocks.alias("n_teams"), count("*").alias("n_sets")
    )
    block_stats = block_stats.filter(
        (col("family") != col("partner")) | (col("n_sets") > 1)
    ).drop("n_sets")
    block_pairs = block_stats.join(
        block_stats.toDF("partner", "family", "n_other_teams"), ["family", "partner"]
    )
    assignments = materialize_as_parquet(
        candidates.join(prepare_lookup(block_pairs), ["family", "partner"])
    )

    candidate_keys = prepare_lookup(
        assignments.select("digest", *(f"first.{name}" for name in DOC_KEY)).distinct()
    )
    candidate_texts = (
        texts.join(candidate_keys, DOC_KEY)
        .select("digest", "text")
        .dropDuplicates(["digest"])
    )
    sub_block = struct("family", pmod(xxhash64("digest"), "n_teams").alias("team"))
    other_sub_block = struct(
        col("partner").alias("family"), col("other_team").alias("team")
    )
    ordered_pair = (
        least(sub_block, other_sub_block),
        greatest(sub_block, other_sub_block),
    )
    replicated_texts = (
        candidate_texts.join(assignments, "digest")
        .withColumn("other_team", explode(sequence(lit(0), col("n_other_teams") - 1)))
        .withColumns(
            dict(
                zip(
                    _BLOCK_PAIR_KEYS,
                    (
                        side[field]
                        for side in ordered_pair
                        for field in ("family", "team")
                    ),
                )
            )
        )
        .select(
            *_BLOCK_PAIR_KEYS,
            (sub_block > other_sub_block).alias("away"),
            "digest",
            "copies",
            "text",
        )
    )
    return (
        repartition_by_keys(replicated_texts, _BLOCK_PAIR_KEYS)
        .sortWithinPartitions(*_BLOCK_PAIR_KEYS, "digest")
        .mapInArrow(
            partial(_compare_block_batches, n_words=n_words, bounds=bounds),
            "digest binary, root binary, n_links long",
        )
    )


def _compare_block_batches(
    batches: Batches, n_words: int, bounds: JaccardBounds
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, *_BLOCK_PAIR_KEYS):
        chunks = split_batches_by_text_size([batch], WORD_SLICE_BYTES)
        sets = (
            shingles
            for chunk in chunks
            for shingles in shingle_sets(chunk["text"], n_words)
        )
        left_block, left_sub_block, right_block, right_sub_block = pair_keys = (
            columns_to_numpy(batch, *_BLOCK_PAIR_KEYS)
        )
        is_self_join = (left_block == right_block) & (left_sub_block == right_sub_block)
        is_right, copies = columns_to_numpy(batch, "away", "copies")
        roots = np.arange(len(batch))
        n_links = np.zeros(len(batch), dtype=np.int64)
        for start, stop in pairwise([*run_starts(*pair_keys).tolist(), len(batch)]):
            rows = slice(start, stop)
            pair_sets = [next(sets) for _ in range(start, stop)]
            if is_self_join[start] or is_right[rows].any():
                local_roots, n_links[rows] = _link_similar_sets(
                    pair_sets, is_right[rows], copies[rows], bounds
                )
                roots[rows] = start + local_roots
        linked = np.flatnonzero(n_links)
        digests = batch["digest"]
        yield pa.record_batch(
            {
                "digest": digests.take(linked),
                "root": digests.take(roots[linked]),
                "n_links": n_links[linked],
            }
        )


def _link_similar_sets(
    sets: list[np.ndarray],
    is_right: np.ndarray,
    copies: np.ndarray,
    bounds: JaccardBounds,
) -> tuple[np.ndarray, np.ndarray]:
    """Join the left and right sets by similarity, or self-join the left sets if the right side is empty.

    Returns, for each set, the index of the first set in its component and the number of linked documents.
    """
    left_indices = np.flatnonzero(~is_right)
    is_self_join = not is_right.any()
    probe_side, build_side = (
        (left_indices[:-1], left_indices)
        if is_self_join
        else (left_indices, np.flatnonzero(is_right))
    )
    index = OverlapIndex([sets[set_idx] for set_idx in build_side])
    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), dtype=np.int64)
    for set_idx, overlaps in zip(
        probe_side, index.overlaps([sets[set_idx] for set_idx in probe_side])
    ):
        matches = build_side[
            overlaps >= bounds.overlap(len(sets[set_idx]), index.sizes)
        ]
        if is_self_join:
            matches = matches[matches > set_idx]
        n_links[set_idx] += copies[matches].sum()
        n_links[matches] += copies[set_idx]
        merge_mask = np.zeros(len(sets), dtype=bool)
        merge_mask[roots[matches]] = merge_mask[roots[set_idx]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return roots, n_links
