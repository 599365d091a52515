"""An external Parquet table whose data persists independently of the session catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fareline.filesystem import FileSystem
from fareline.sinks.datasets import isolated_staging_dir
from fareline.sources.stored_trips import read_parquet_if_exists


@dataclass(frozen=True)
class CatalogTable:
    """The table ``name``, stored at ``location`` unless it is already registered with a different location.

    If ``load_column`` is set, a newly created table is partitioned by that string column, with one partition per load.
    """

    spark: SparkSession
    name: str
    location: str
    load_column: str | None = None

    def attach(self) -> bool:
        """Return whether the table exists, re-registering it from its data files if needed.

        An in-memory catalog loses its tables when the session ends. If the files remain, the table is registered with
        the schema and partitioning inferred from them; ``saveAsTable`` would silently overwrite them.
        """
        if self.spark.catalog.tableExists(self.name):
            return True
        existing_df = read_parquet_if_exists(self.spark, self.location)
        if existing_df is None:
            return False
        sample_file = existing_df._jdf.inputFiles()[0]
        partition_by = [
            column for column in existing_df.columns if f"/{column}=" in sample_file
        ]
        self._register(existing_df.schema, partition_by)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def create_if_missing(self, schema: StructType) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        if self.attach():
            return False
        self._register(schema, [self.load_column] if self.load_column else [])
        return True

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def stored_at(self) -> str:
        """Return the table location registered in the catalog."""
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER({name})", name=self.name
        )
        return metadata_df.filter("col_name = 'Location'").collect()[-1].data_type

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table, matching columns by name."""
        with isolated_staging_dir(df.sparkSession):
            df.select(*self.read().columns).write.insertInto(self.name)

    def append_load(self, df: DataFrame, load_id: str) -> None:
        """Append one load. If the table has the load column, overwrite the load's partition so reruns are idempotent."""
        table_df = self.read()
        if self.load_column not in table_df.columns:
            self.append(df)
            return
        target = f"IDENTIFIER({{name}}) PARTITION ({self.load_column} = {{load_id}})"
        with isolated_staging_dir(self.spark):
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}",
                name=self.name,
                load_id=load_id,
                rows=df.select(*table_df.drop(self.load_column).columns),
            )

    def _register(self, schema: StructType, partition_by: Sequence[str]) -> None:
        if self.load_column in partition_by:
            # Keep load IDs as strings, even if partition type inference reads them as numbers or dates.
            other_fields = [field for field in schema if field.name != self.load_column]
            schema = StructType(
                [*other_fields, StructField(self.load_column, StringType())]
            )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER({{name}}) ({schema.toNullable().toDDL()}) "
            f"USING parquet OPTIONS (compression 'snappy') {partition_clause} LOCATION {{location}}",
            name=self.name,
            location=FileSystem(self.spark).qualify(self.location),
        )
