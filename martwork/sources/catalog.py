"""External tables registered in the Spark catalog for use in SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwork.sources.files import to_absolute_uri, empty_dataframe, verify_row_count


@dataclass(frozen=True)
class ExternalTable:
    """A Parquet table that SQL can refer to by ``name``.

    It is an external table at ``location``, so dropping it never removes data files.
    """

    spark: SparkSession
    name: str
    location: str

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def load(self, df: DataFrame) -> int:
        """Create or replace the table from ``df``, then verify and return its row count."""
        self._create(df)
        return verify_row_count(
            self.name, expected=df.count(), found=self.read().count()
        )

    def create_like(self, source: DataFrame) -> None:
        """Create or replace the table with the schema of ``source`` and no rows."""
        self._create(source.limit(0))

    def append(self, df: DataFrame) -> None:
        """Insert rows by column name, dropping extra columns and using defaults for missing ones."""
        common_cols = [name for name in self.read().columns if name in df.columns]
        self._run(
            "INSERT INTO IDENTIFIER(?) BY NAME SELECT * FROM {rows}",
            rows=df.select(common_cols),
        )

    def add_column(self, name: str, data_type: str, default_sql: str) -> None:
        """Add a column whose default applies to existing rows, without rewriting data files."""
        column_ddl = f"`{name}` {data_type} DEFAULT {default_sql}"
        self._run(f"ALTER TABLE IDENTIFIER(?) ADD COLUMN {column_ddl}")

    def empty(self) -> None:
        """Truncate the table, preserving its schema."""
        empty_dataframe(self.spark, self.read().schema).write.insertInto(
            self.name, overwrite=True
        )

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        self._run("DROP TABLE IF EXISTS IDENTIFIER(?)")

    def _create(self, df: DataFrame) -> None:
        # The catalog would resolve a relative path against its warehouse directory.
        path = to_absolute_uri(self.spark, self.location)
        df.write.saveAsTable(self.name, format="parquet", mode="overwrite", path=path)

    def _run(self, statement: str, **tables: DataFrame) -> None:
        self.spark.sql(statement, args=[self.name], **tables)
