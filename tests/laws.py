"""Invariants that every risk table must satisfy, regardless of the forecast and random samples."""

from pyspark.sql import DataFrame

from stockrisk.columns import DATE, RISK_MEASURES, SERIES_KEYS, SERIES_DAY_KEYS


def assert_risk_invariants(risk_df: DataFrame, opening_stock: float = 500) -> None:
    """Assert that measures are in range and that, without restocking, a series' risk never decreases."""
    risk_pdf = risk_df.toArrow().to_pandas().sort_values(DATE)
    assert list(risk_pdf.columns) == [*SERIES_DAY_KEYS, *RISK_MEASURES]
    assert len(risk_pdf) and risk_pdf.notna().all(axis=None)
    assert not risk_pdf.duplicated(list(SERIES_DAY_KEYS)).any()
    assert risk_pdf.stockout_prob.between(0, 1).all()
    assert risk_pdf.demand_p50.between(0, risk_pdf.demand_p95).all()
    assert (risk_pdf.expected_stock <= opening_stock).all()
    for _, series_pdf in risk_pdf.groupby(list(SERIES_KEYS)):
        assert series_pdf.stockout_prob.is_monotonic_increasing
        assert series_pdf.expected_stock.is_monotonic_decreasing
