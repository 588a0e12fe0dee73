"""Product catalogue build: brands, canonical products, an old-to-new id crosswalk and an error table.

The steps run in a fixed order because later steps read earlier results:

1. brand tidied (white space cut, sentence case);
2. name cut before its first digit (the pack size) and tidied;
   catalogue rows with a category are copied to the error table here;
3. rows without name or brand dropped;
4. pack size normalised (``1.5 lt`` -> ``1500.0 ml``);
5. the brand, lower-cased and folded to ASCII, deleted from the name;
6. EAN derived from the source id;
7. one product per (name, pack size, brand, EAN) with nulls equal,
   numbered by first appearance; every kept source id maps to one product.

The catalogue is fixed in size (it does not grow with price data), so its
distinct steps are plain hash aggregates; ids come from the
partition-independent numbering of ``operators.ids``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.codes import extract_ean
from pricehouse.functions.quantity import normalise_pack_size
from pricehouse.functions.text import fold_accents, remove_substring, text_before_digit, tidy
from pricehouse.operators.components import connected_components
from pricehouse.operators.ids import assign_ids, first_appearance_ids
from pricehouse.operators.joins import join_null_safe, sized_broadcast
from pricehouse.operators.quality import quarantine
from pricehouse.schema import FLAGGED_PRODUCT, ORDER_COL, read_in_order, table_path
from pricehouse.session import materialise

PRODUCT_KEY = ("nombre", "presentacion", "marcaId", "codigoEAN")


@dataclass
class ProductTables:
    producto: DataFrame
    marca: DataFrame
    producto_auxiliar: DataFrame
    producto_error: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "producto": self.producto,
            "marca": self.marca,
            "producto_auxiliar": self.producto_auxiliar,
            "producto_error": self.producto_error,
        }


def tidy_names(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2: brand tidied, name cut before its first digit and tidied."""
    return raw.withColumn("marca", tidy(F.col("marca"))).withColumn(
        "nombre", tidy(text_before_digit(F.col("nombre")))
    )


def flag_categorised(named: DataFrame) -> DataFrame:
    """Catalogue rows that carry a category, as error rows; nothing is removed."""
    flagged = quarantine(named, F.col("categoria1").isNotNull(), FLAGGED_PRODUCT)
    return flagged.select(
        F.col("id").alias("antiguoId"),
        "marca",
        "nombre",
        "presentacion",
        "categoria1",
        "categoria2",
        "categoria3",
        "tipoError",
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Steps 1 to 6 over every catalogue row; rows without name or brand are dropped.

    Keeps ``id`` and the row-order column of ``raw``.
    """
    named = tidy_names(raw).na.drop("any", subset=["nombre", "marca"])
    return named.select(
        "id",
        "marca",
        remove_substring(F.col("nombre"), fold_accents(F.col("marca"))).alias("nombre"),
        normalise_pack_size(F.col("presentacion")).alias("presentacion"),
        extract_ean(F.col("id")).alias("codigoEAN"),
        ORDER_COL,
    )


def brand_table(cleaned: DataFrame) -> DataFrame:
    """One row per distinct cleaned brand, ``marcaId`` by first kept row."""
    return first_appearance_ids(cleaned, ["marca"], ORDER_COL, "marcaId").select("marcaId", "marca")


def build_products(raw: DataFrame) -> ProductTables:
    """Whole product build from a catalogue with a row-order column ``_order``."""
    errors = flag_categorised(tidy_names(raw))
    cleaned = materialise(clean_rows(raw))
    marca = materialise(brand_table(cleaned))
    with_brand = cleaned.join(sized_broadcast(marca), "marca", "left")
    products = first_appearance_ids(with_brand, list(PRODUCT_KEY), ORDER_COL, "productoId")
    products = materialise(products.select("productoId", *PRODUCT_KEY))
    crosswalk = join_null_safe(
        with_brand.select(*PRODUCT_KEY, F.col("id").alias("antiguoId")), products, list(PRODUCT_KEY), "left"
    ).select("productoId", "antiguoId")
    return ProductTables(
        producto=products,
        marca=marca,
        producto_auxiliar=crosswalk,
        producto_error=errors,
    )


def extend_dimension(stored: DataFrame, rows: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """The ``keys`` tuples of ``rows`` that ``stored`` lacks (nulls equal), numbered on from its highest id by first row."""
    firsts = rows.groupBy(*keys).agg(F.min(ORDER_COL).alias(ORDER_COL))
    known = join_null_safe(firsts, stored.select(id_col, *keys), keys)
    last = stored.agg(F.max(id_col)).first()[0] or 0
    return materialise(assign_ids(known.where(F.col(id_col).isNull()), id_col, [ORDER_COL], start=last + 1).select(id_col, *keys))


def new_products(stored: ProductTables, raw: DataFrame) -> ProductTables:
    """What a newer catalogue adds to the stored product tables; stored rows and ids stay as they are.

    A brand or product that is stored already keeps its id.  New ones follow
    the highest id, in the order of their first kept row.  The same catalogue
    again adds nothing.
    """
    cleaned = materialise(clean_rows(raw))
    marca = extend_dimension(stored.marca, cleaned, ["marca"], "marcaId")
    with_brand = materialise(cleaned.join(sized_broadcast(materialise(stored.marca.unionByName(marca))), "marca"))
    producto = extend_dimension(stored.producto, with_brand, list(PRODUCT_KEY), "productoId")
    products = stored.producto.unionByName(producto)
    crosswalk = join_null_safe(with_brand.select(*PRODUCT_KEY, F.col("id").alias("antiguoId")), products, list(PRODUCT_KEY))
    crosswalk = crosswalk.select("productoId", "antiguoId").join(stored.producto_auxiliar, ["productoId", "antiguoId"], "left_anti")
    errors = flag_categorised(tidy_names(raw))
    return ProductTables(producto, marca, crosswalk, errors.join(stored.producto_error, _same_row(errors, stored.producto_error), "left_anti"))


def _same_row(some: DataFrame, others: DataFrame) -> Column:
    return reduce(and_, [some[c].eqNullSafe(others[c]) for c in some.columns])


def read_product_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_in_order(spark, table_path(sf_dir, "product_feed"))


# -- queries over the product catalogue ------------------------------------


def brand_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Brand dimension with first-appearance ids."""
    return build_products(read_product_feed(spark, sf_dir)).marca


def product_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every kept source product id with the surrogate id of its canonical product."""
    return build_products(read_product_feed(spark, sf_dir)).producto_auxiliar


def product_error_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue rows with a category, copied to the error table."""
    return flag_categorised(tidy_names(read_product_feed(spark, sf_dir)))


def clean_product_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned attributes of each kept catalogue row before de-duplication."""
    return clean_rows(read_product_feed(spark, sf_dir)).select("id", "marca", "nombre", "presentacion", "codigoEAN")


def normalise_pack_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct raw pack size with its normalised form."""
    sizes = spark.read.parquet(table_path(sf_dir, "product_feed")).select("presentacion").distinct()
    return sizes.select("presentacion", normalise_pack_size(F.col("presentacion")).alias("normalised"))


def derive_ean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """EAN code of each distinct source product id."""
    ids = spark.read.parquet(table_path(sf_dir, "product_feed")).select("id").distinct()
    return ids.select("id", extract_ean(F.col("id")).alias("codigoEAN"))


def crosswalk_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crosswalk rows missing either id; empty on a correct build."""
    crosswalk = product_crosswalk(spark, sf_dir)
    return crosswalk.where(F.col("productoId").isNull() | F.col("antiguoId").isNull())


def identity_groups(producto: DataFrame) -> DataFrame:
    """Products that are one item: linked by a shared EAN, or by name, pack size and brand, transitively."""
    by_ean = producto.where(F.col("codigoEAN").isNotNull()).select(
        "productoId", F.struct(F.lit("ean").alias("kind"), F.col("codigoEAN").alias("value")).alias("key")
    )
    described = F.col("nombre").isNotNull() & F.col("presentacion").isNotNull() & F.col("marcaId").isNotNull()
    by_description = producto.where(described).select(
        "productoId",
        F.struct(
            F.lit("description").alias("kind"),
            F.to_json(F.struct("nombre", "presentacion", "marcaId")).alias("value"),
        ).alias("key"),
    )
    groups = connected_components(producto, by_ean.unionByName(by_description), "productoId", "key")
    return groups.select("productoId", F.col("group").alias("groupId"))


def product_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group id (smallest product id of its component) of every canonical product."""
    return identity_groups(build_products(read_product_feed(spark, sf_dir)).producto)
