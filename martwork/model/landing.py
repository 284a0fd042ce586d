"""The landing zone, which holds one row per received file or API response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

COUNTRIES_API = "countries_api"
STORE_CSV = "store_csv"
RESELLER_XML = "reseller_xml"

# Expected header and numeric formats for store CSV exports.
STORE_COLUMNS = (
    "order_id",
    "customer",
    "product",
    "category",
    "amount",
    "quantity",
    "order_date",
    "status",
)
STORE_INTEGER_PATTERN = "[0-9]{1,18}"
STORE_AMOUNT_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def filter_by_source(landed_files: DataFrame, source_system: str) -> DataFrame:
    """Return the landed files from the given source system."""
    return landed_files.filter(col("source_system") == source_system)
