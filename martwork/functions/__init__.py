"""Column expressions built only from Spark built-in functions, with no Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column for either a column name or an existing Column."""
    return F.col(col) if isinstance(col, str) else col
