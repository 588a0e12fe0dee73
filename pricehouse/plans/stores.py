"""Store file build: the store table plus banner, store-type, province and locality dimensions.

Banner, store type and province are the raw values, compared exactly and
numbered by first appearance in the store file.  A locality is its tidied
name within a province (accents kept), so the same name in two provinces
gives two localities.  The store table looks the locality up on the raw
province plus the tidied name, and that lookup must be many-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.codes import chain_from_store_id
from pricehouse.functions.text import tidy
from pricehouse.operators.ids import first_appearance_ids
from pricehouse.operators.joins import assert_unique_keys, join_null_safe, sized_broadcast
from pricehouse.schema import ORDER_COL, read_in_order, table_path
from pricehouse.session import materialise

BANNER_KEY = ("banderaId", "comercioId", "banderaDescripcion", "comercioRazonSocial")


@dataclass
class StoreTables:
    sucursal: DataFrame
    comercio_bandera: DataFrame
    tipo_sucursal: DataFrame
    provincia: DataFrame
    localidad: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "sucursal": self.sucursal,
            "comercio_bandera": self.comercio_bandera,
            "tipo_sucursal": self.tipo_sucursal,
            "provincia": self.provincia,
            "localidad": self.localidad,
        }


def extract_dimension(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Distinct ``cols`` tuples (exact, nulls equal) numbered by first appearance."""
    return materialise(first_appearance_ids(df, cols, ORDER_COL, id_col).select(id_col, *cols))


def build_stores(raw: DataFrame) -> StoreTables:
    """Whole store build from a store file with a row-order column ``_order``."""
    banner = extract_dimension(raw, list(BANNER_KEY), "comercioBanderaId")
    store_type = extract_dimension(raw, ["sucursalTipo"], "tipoSucursalId")
    province = extract_dimension(raw, ["provincia"], "provinciaId")

    with_province = join_null_safe(
        raw.withColumn("localidad", tidy(F.col("localidad"))), sized_broadcast(province), ["provincia"]
    )
    locality = extract_dimension(with_province, ["provinciaId", "localidad"], "localidadId").select(
        "localidadId", "localidad", "provinciaId"
    )
    # Look localities up by their natural key: raw province plus tidied name.
    locality_key = join_null_safe(locality, province, ["provinciaId"], "left").select(
        "localidadId", "provincia", "localidad"
    )
    assert_unique_keys(locality_key, ["provincia", "localidad"], "locality lookup")

    stores = raw.withColumn("localidad", tidy(F.col("localidad")))
    stores = join_null_safe(stores, sized_broadcast(banner), list(BANNER_KEY))
    stores = join_null_safe(stores, sized_broadcast(store_type), ["sucursalTipo"])
    stores = join_null_safe(stores, sized_broadcast(locality_key), ["provincia", "localidad"])
    sucursal = stores.select(
        F.col("id").alias("sucursalId"),
        tidy(F.col("sucursalNombre")).alias("sucursalNombre"),
        "comercioBanderaId",
        "tipoSucursalId",
        "localidadId",
        tidy(F.col("direccion")).alias("direccion"),
        F.nanvl(F.col("lat"), F.lit(None).cast("double")).alias("latitud"),
        F.nanvl(F.col("lng"), F.lit(None).cast("double")).alias("longitud"),
    )
    return StoreTables(
        sucursal=sucursal,
        comercio_bandera=banner,
        tipo_sucursal=store_type,
        provincia=province,
        localidad=locality,
    )


def read_store_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_in_order(spark, table_path(sf_dir, "store_feed"))


# -- queries over the store file --------------------------------------------


def store_banner_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_stores(read_store_feed(spark, sf_dir)).comercio_bandera


def store_type_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_stores(read_store_feed(spark, sf_dir)).tipo_sucursal


def province_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_stores(read_store_feed(spark, sf_dir)).provincia


def locality_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_stores(read_store_feed(spark, sf_dir)).localidad


def store_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chain ``N-M`` of each store id ``N-M-B``; null for ids of any other shape."""
    stores = spark.read.parquet(table_path(sf_dir, "store_feed"))
    return stores.select(F.col("id").alias("sucursalId"), chain_from_store_id(F.col("id")).alias("chain"))
