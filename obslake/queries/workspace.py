"""An isolated scratch data lake in which a query runs its job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, substring_index
from pyspark.sql.types import StructType

from obslake.functions.documents import one_line
from obslake.operators.records import filter_partitioned_objects
from obslake.operators.schemas import schema_from_field_types
from obslake.sources import catalog, files, zones
from obslake.sources.listing import write_objects
from obslake.sources.scratch import new_scratch_path
from obslake.sources.tables import read_table, table_path
from obslake.sources.warehouse import append_to_warehouse, create_warehouse


class Workspace:
    """A new directory under the shared checkpoint directory, populated from the input tables."""

    def __init__(self, spark: SparkSession, tables: str):
        self.spark = spark
        self.tables = tables
        self.root = new_scratch_path(spark, "lake")

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the workspace."""
        return f"{self.root}/{name}"

    def database(self) -> str:
        """Return the name of the workspace's catalog database, creating it on first use."""
        name = self.root.rpartition("/")[2].replace("-", "_")
        catalog.create_database(self.spark, name, self.path("warehouse"))
        return name

    def register_in_place(self, source_table: str, table_name: str) -> str:
        """Register an input table in the catalog as ``table_name`` without copying it, and return the database name."""
        database = self.database()
        schema = read_table(self.spark, self.tables, source_table).schema
        catalog.register_table(
            self.spark,
            database,
            table_path(self.tables, source_table),
            "parquet",
            schema,
            name=table_name,
        )
        return database

    def unpack_raw_zone(
        self, condition: Column | None = None, packed: bool = True
    ) -> str:
        """Add the date-partitioned ``raw_objects`` that match ``condition``, if given, to the raw zone and return its path.

        Bodies are preserved byte for byte. Each is written to its own file, except that with ``packed`` non-empty
        single-line bodies are combined into JSON Lines files, as the ingest job would write them.
        """
        objects = filter_partitioned_objects(
            read_table(self.spark, self.tables, "raw_objects")
        )
        raw_path = self.path("raw")
        objects = objects if condition is None else objects.filter(condition)
        files.make_folders(self.spark, raw_path)
        if packed:
            is_single_line = (col("body") != "") & (
                one_line(col("body")) == col("body")
            )
            zones.write_raw_bodies(objects.filter(is_single_line), raw_path)
            objects = objects.filter(~is_single_line)
        write_objects(_with_hashed_file_names(objects), self.root)
        return raw_path

    def warehouse_table(self, name: str) -> str:
        """Load the input table ``name`` into a warehouse table of the same name, and return its qualified name."""
        table = f"{self.database()}.{name}"
        create_warehouse(self.spark, table)
        append_to_warehouse(read_table(self.spark, self.tables, name), table)
        return table

    def cataloged_schema(self, table_name: str) -> StructType:
        """Return a table's schema from ``catalog_fields``. Only metadata is collected: one row per field."""
        fields_df = read_table(self.spark, self.tables, "catalog_fields")
        field_rows = (
            fields_df.filter(fields_df.table_name == table_name)
            .select("field_path", "data_type")
            .collect()
        )
        return schema_from_field_types(dict(sorted(field_rows)))


def _with_hashed_file_names(objects: DataFrame) -> DataFrame:
    """Name each file after a hash of its key, since keys may contain arbitrary text after the day partition."""
    hashed_key = concat(
        substring_index("object_key", "/", 4), lit("/"), md5("object_key"), lit(".json")
    )
    return objects.withColumn("object_key", hashed_key)
