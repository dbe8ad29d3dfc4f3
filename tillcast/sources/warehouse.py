"""Read the retail star schema from a directory with one Parquet dataset per table."""

from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillcast.sources.folders import modified_at
from tillcast.sources.schemas import SCHEMAS, NoFilesError, WarehouseError, validate

STORE_ATTRIBUTES = ["storename", "city", "country", "location"]

# Maps each fact table foreign key to the join key name it shares with its dimension in the jobs.
JOIN_KEYS = {"idstore": "store_id", "idproduct": "product_id", "idcalendar": "date_id"}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def with_stored_names(fact_df: DataFrame) -> DataFrame:
    """Rename the join keys back to their source column names in the fact tables."""
    return fact_df.withColumnsRenamed(
        {key: source_col for source_col, key in JOIN_KEYS.items()}
    )


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables, loaded lazily with standardized join key names.

    Only dimension primary keys are assumed to be non-null and unique. Any other value may be null,
    and fact tables may contain duplicate rows and orphaned foreign keys.
    """

    spark: SparkSession
    folder: str
    sale_lines: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        """Read a table with its source column names, validated against its declared schema."""
        return read_table(self.spark, name, table_path(self.folder, name))

    def with_sales(self, sales_df: DataFrame) -> "Warehouse":
        """Return a copy that uses ``sales_df`` as its sales, e.g. a load, a period or a stream."""
        return replace(self, sale_lines=sales_df)

    @cached_property
    def sales(self) -> DataFrame:
        """Sales facts: store_id, product_id, date_id, receipt, unitssold."""
        sales_df = (
            self.table("factsales") if self.sale_lines is None else self.sale_lines
        )
        return sales_df.withColumnsRenamed(JOIN_KEYS)

    @cached_property
    def inventory(self) -> DataFrame:
        """Inventory facts: store_id, product_id, stockonhand."""
        return self.table("factinventory").withColumnsRenamed(JOIN_KEYS)

    @cached_property
    def dates(self) -> DataFrame:
        """Date dimension: date_id, ds. Several IDs may share a date, and a date may be unknown."""
        return self.table("dimdate").withColumnsRenamed(
            {"id": "date_id", "fulldate": "ds"}
        )

    @cached_property
    def stores(self) -> DataFrame:
        """Store dimension: store_id, storename, city, country, location (the site type)."""
        return self.table("dimstore").withColumnRenamed("id", "store_id")

    @cached_property
    def products(self) -> DataFrame:
        """Product dimension: product_id, category, decimal price and cost, and two non-null flags.

        ``priced`` is true if the price is known, and ``costed`` if both price and cost are known.
        """
        return self.table("dimproduct").select(
            col("id").alias("product_id"),
            "category",
            col("priceeur").alias("price"),
            col("costeur").alias("cost"),
            expr("ispricemissing IS FALSE").alias("priced"),
            expr("ispricemissing IS FALSE AND iscostmissing IS FALSE").alias("costed"),
        )


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read Parquet files after validating them against the declared schema of ``table``."""
    version = modified_at(spark, path)
    if version is None:
        raise WarehouseError(f"Table {table} is missing: there is nothing at {path}")
    _validate_once(spark, table, path, version)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


@lru_cache(maxsize=64)
def _validate_once(spark: SparkSession, table: str, path: str, version: int) -> None:
    """Validate the schema once per ``version``, since schema inference triggers a Spark job."""
    try:
        inferred_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise NoFilesError(f"Table {table} has no Parquet files at {path}") from error
    file_schema = inferred_schema
    if inferred_schema != SCHEMAS[table]:
        file_schema = spark.read.parquet(path, recursiveFileLookup=True).schema
    # Partition values are strings in directory names and are cast to the declared type on read.
    validate(
        table,
        inferred_schema,
        untyped=set(inferred_schema.names) - set(file_schema.names),
    )
