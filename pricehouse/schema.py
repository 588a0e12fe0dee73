"""Names and schemas of the raw inputs and the warehouse tables.

Only this module and the ``plans`` package know the column names of the
data model; operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Week that the initial load handles without key repair or quarantine.
FIRST_WEEK = "20210104"
BUSIEST_STORE = "9-1-688"

# Raw price line columns: the three data fields of a weekly file.
PRICE_FIELDS = ("precio", "producto_id", "sucursal_id")
PRICE_FIELDS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRICE_FIELDS])

# A price line as delivered: where it came from, and its three fields as text.
PRICE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("precio", T.StringType()),
        T.StructField("producto_id", T.StringType()),
        T.StructField("sucursal_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("precioId", T.LongType()),
        T.StructField("precio", T.DoubleType()),
        T.StructField("productoId", T.LongType()),
        T.StructField("sucursalId", T.StringType()),
        T.StructField("semanaId", T.StringType()),
    ]
)
FACT_COLUMNS = tuple(FACTS_SCHEMA.fieldNames())

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("precioId", T.LongType()),
        T.StructField("precio", T.StringType()),
        T.StructField("productoId", T.LongType()),
        T.StructField("sucursalId", T.StringType()),
        T.StructField("semanaId", T.StringType()),
        T.StructField("producto_id", T.StringType()),
        T.StructField("tipoError", T.IntegerType()),
    ]
)
REJECT_COLUMNS = tuple(REJECTS_SCHEMA.fieldNames())

# Error codes of quarantined price rows.
MISSING_PRICE = 0
UNKNOWN_PRODUCT = 1
# Error code of catalogue rows copied to the product error table.
FLAGGED_PRODUCT = 0

ORDER_COL = "_order"
"""Position of a row in its source table: (file path, row index) as a struct."""


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table and keep each row's position as ``_order``.

    Row order decides first-appearance ids; Parquet exposes it through the
    hidden ``_metadata`` column, so no extra pass is needed.
    """
    df = spark.read.parquet(path)
    order = F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    return df.select("*", order.alias(ORDER_COL))


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def read_price_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price lines with ``received_at`` as a timestamp and the schema above."""
    df = read_table(spark, sf_dir, "price_rows")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICE_ROWS_SCHEMA.fields])
