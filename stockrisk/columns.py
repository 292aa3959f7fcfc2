"""Column names shared across tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, VariantType

DATE = "sale_date"
STORE = "store_id"
PRODUCT = "product_id"
SCENARIO = "scenario_id"

# A series is the history of one product in one store.
SERIES_KEYS = (STORE, PRODUCT)
SERIES_DAY_KEYS = (DATE, STORE, PRODUCT)

# Row number within a series. Downstream steps use it as a sort key, because the order of duplicate
# rows cannot be recovered from their values.
SERIES_ROW = "series_row"

# Sales file columns, in file order, with their bronze layer types.
SALES_FIELDS = {
    DATE: "string",
    STORE: "string",
    PRODUCT: "string",
    "units": "int",
    "unit_price": "double",
    "on_promo": "int",
    "category": "string",
    "revenue": "double",
}

# Maps the risk table's median and high-demand columns to their percentiles.
DEMAND_PERCENTILES = {"demand_p50": 50, "demand_p95": 95}
RISK_MEASURES = ("stockout_prob", *DEMAND_PERCENTILES, "expected_stock")


def quoted(name: str) -> str:
    """Quote a source column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of scalar columns, which can be sorted and hashed."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
