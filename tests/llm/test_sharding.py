import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stockrisk.llm import queries, sharding
from stockrisk.sources.layers import read_table
from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows


def compute_optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    """Return the smallest possible maximum shard size, using dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_well_formed(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("detail_bits", "hot_rows"), [(8, 0), (3, 0), (8, 700)])
def test_shards_form_optimal_contiguous_partition(
    spark, monkeypatch, detail_bits, hot_rows
):
    monkeypatch.setattr(sharding, "DETAIL_BITS", detail_bits)
    rng = random.Random(1)
    keys = [rng.randint(-(2**63), 2**63 - 1) for _ in range(1_400)] + [2**62] * hot_rows
    sizes = [int(rng.lognormvariate(5, 1.2)) for _ in keys]
    table = pa.table({"doc_id": range(len(keys)), "group_key": keys, "size": sizes})
    rows = sharding.assign_shards(spark.createDataFrame(table), 9).collect()

    assert_well_formed(rows)
    assert [
        row.group_key for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ] == sorted(keys)
    assert len({(row.group_key, row.shard) for row in rows}) == len(set(keys))
    group_sizes, shard_sizes = Counter(), Counter()
    for row in rows:
        group_sizes[row.group_key] += row.size
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(9))
    assert max(shard_sizes.values()) == compute_optimal_max_shard_size(
        [group_sizes[key] for key in sorted(group_sizes)], 9
    )


def test_write_shards_preserves_edge_case_rows_and_colocates_duplicates(
    spark, tmp_path, any_group_size
):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    rows = sharding.write_shards(docs_df, 40, str(tmp_path / "shards")).collect()
    assert_well_formed(rows)
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        make_edge_case_rows()
    )
    assert len({(row.text or "", row.shard) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert {row["_rank"] for row in rows} == {"own"}


def test_handles_null_sizes_null_keys_and_empty_input(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, -5, 3)], "doc_id long, size long, group_key long"
    )
    assert to_multiset(
        sharding.assign_shards(df, 3), "doc_id", "shard", "slot"
    ) == to_multiset([(1, 0, 0), (2, 0, 1)])
    assert sharding.assign_shards(df.limit(0), 3).count() == 0


def test_builds_sample_manifest_without_python_udfs(spark, sample_dir):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert to_multiset(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == to_multiset(expected)
    assert {row.shard for row in manifest_df.collect()} == set(range(40))
    plan = manifest_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
