"""Chunked risk computation for series that are too large for one task.

Each day is processed independently, and an oversized day is split into several chunks. Each chunk
starts from the cumulative demand of earlier chunks, so the result matches a sequential pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    rint,
    sort_array,
    struct,
    when,
)

from stockrisk.columns import DATE, DEMAND_PERCENTILES, RISK_MEASURES, SCENARIO
from stockrisk.functions.numbers import integer_divide
from stockrisk.operators.groups import (
    Groups,
    get_group_limit,
    rank_rows,
    repartition_by_keys,
)
from stockrisk.operators.paths import (
    DRAW_KEY,
    PRIOR_DEMAND,
    N_ROWS,
    ROW_ORDER,
    SamplingSettings,
    compute_path_risk,
    count_demand_in_bands,
    total_demand,
)
from stockrisk.operators.scenarios import demand_percentiles
from stockrisk.sources.scratch import materialize

# ``_series`` and ``_piece`` are structs, so they match as join keys even when an ID or the date is null.
_CHUNK_KEYS = ["_series", "_piece"]
_DAY_KEYS = ["_series", DATE]


def compute_risk_in_chunks(
    df: DataFrame, keys: Sequence[str], sampling: SamplingSettings, n_rows: int
) -> DataFrame:
    """Compute daily risk for at most ``n_rows`` forecast rows with ``STOCK``, ``DRAW_KEY`` and ``ROW_ORDER``."""
    # ROW_ORDER is unique within a day, so fixed-width ranges of it give consecutive chunks of bounded size.
    chunk_id = struct(
        DATE,
        integer_divide(col(ROW_ORDER), get_group_limit(df.sparkSession)).alias(
            "number"
        ),
    )
    keyed = materialize(
        df.withColumns({"_series": struct(*keys), "_piece": chunk_id}).drop(*keys)
    )
    chunks = repartition_by_keys(keyed, _CHUNK_KEYS, n_rows)
    chunk_risk = materialize(
        compute_path_risk(_with_prior_demand(chunks, sampling), _CHUNK_KEYS, sampling)
    )

    percentiles = _compute_daily_percentiles(chunks, chunk_risk, sampling)
    partial_results = chunk_risk.drop(*DEMAND_PERCENTILES).unionByName(
        percentiles, allowMissingColumns=True
    )
    n_draws = col(N_ROWS) * sampling.n_scenarios
    risk = partial_results.groupBy(*_DAY_KEYS).agg(
        (F.sum(rint(col("stockout_prob") * n_draws)) / F.sum(n_draws)).alias(
            "stockout_prob"
        ),
        *(F.max(name).alias(name) for name in DEMAND_PERCENTILES),
        (F.sum(col("expected_stock") * n_draws) / F.sum(n_draws)).alias(
            "expected_stock"
        ),
    )
    return risk.select(DATE, "_series.*", *RISK_MEASURES)


def _with_prior_demand(chunks: DataFrame, sampling: SamplingSettings) -> DataFrame:
    """Add ``PRIOR_DEMAND`` to each chunk's first row: the total demand of all earlier chunks, per scenario."""
    totals = total_demand(chunks, _CHUNK_KEYS, {"totals": sampling}).select(
        *_CHUNK_KEYS,
        col(DRAW_KEY).alias("first_draw"),
        posexplode("totals").alias(SCENARIO, "total"),
    )
    path_window = Window.partitionBy("_series", SCENARIO).orderBy("_piece")
    prior_total = F.sum("total").over(
        path_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_by_scenario = sort_array(collect_list(struct(SCENARIO, "earlier")))["earlier"]
    prior_demand = (
        totals.withColumn("earlier", coalesce(prior_total, lit(0.0)))
        .groupBy(*_CHUNK_KEYS, "first_draw")
        .agg(prior_by_scenario.alias("earlier"))
    )
    return (
        chunks.join(prior_demand, _CHUNK_KEYS)
        .withColumn(
            PRIOR_DEMAND, when(col(DRAW_KEY) == col("first_draw"), col("earlier"))
        )
        .drop("earlier", "first_draw")
    )


def _compute_daily_percentiles(
    chunks: DataFrame, chunk_risk: DataFrame, sampling: SamplingSettings
) -> DataFrame:
    """Compute exact daily demand percentiles, using the per-chunk percentiles as bounds.

    A daily percentile lies between its minimum and maximum across that day's chunks. Clamping
    draws outside these narrow bands to the band edges preserves the percentiles, and reduces nearly
    all draws to a few value counts before the shuffle.
    """
    day_window = Window.partitionBy(*_DAY_KEYS)
    bands = [
        struct(
            F.min(name).over(day_window).alias("low"),
            F.max(name).over(day_window).alias("high"),
        )
        for name in DEMAND_PERCENTILES
    ]
    with_bands = chunk_risk.withColumns(
        {"n_pieces": count("*").over(day_window), "bands": array(*bands)}
    )
    single_chunk = with_bands.filter(col("n_pieces") == 1).select(
        *_DAY_KEYS, *DEMAND_PERCENTILES
    )
    multi_chunk = with_bands.filter(col("n_pieces") > 1).select(*_CHUNK_KEYS, "bands")
    if multi_chunk.isEmpty():
        return single_chunk
    counts = materialize(
        count_demand_in_bands(
            chunks.join(multi_chunk, _CHUNK_KEYS), _CHUNK_KEYS, sampling
        )
    )
    ranked = rank_rows(
        counts, Groups.measure(counts, _DAY_KEYS), ["demand"], weight="n_draws"
    )
    return single_chunk.unionByName(
        ranked.groupBy(*_DAY_KEYS).agg(*demand_percentiles())
    )
