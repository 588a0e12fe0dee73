"""Profiles and repairs of the raw price lines, and of the store file.

These answer the questions a data team asks of a new delivery: how many
lines per file, how many keys are missing or damaged, what the prices look
like per week, and how to fill missing prices.  Weeks are profiled all at
once, grouped by ``semanaId``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehouse.functions.codes import (
    format_from_filename,
    has_second_word,
    last_week_in_name,
    repair_product_code,
    week_for_sheet,
    week_from_filename,
)
from pricehouse.operators.ids import assign_ids
from pricehouse.operators.joins import sized_broadcast
from pricehouse.operators.profile import (
    approx_quartiles,
    column_mode,
    describe_numeric,
    describe_text,
    distinct_counts,
    null_percentage,
    profile_columns,
    table_shape,
)
from pricehouse.operators.quality import quarantine
from pricehouse.plans.prices import first_deliveries, missing, price_as_double, weeks_of
from pricehouse.schema import PRICE_FIELDS, read_price_rows, read_table
from pricehouse.session import materialise, scratch_dir

RAW_COLUMNS = ("file_name", "sheet", "line_no", "precio", "producto_id", "sucursal_id", "received_at")
LANDING_ORDER = ("received_at", "file_name", "sheet", "line_no")
STORE_TEXT_COLUMNS = (
    "id",
    "banderaDescripcion",
    "comercioRazonSocial",
    "provincia",
    "localidad",
    "direccion",
    "sucursalNombre",
    "sucursalTipo",
)


def _landing_order():
    return [F.col(c) for c in LANDING_ORDER]


def rows_with_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines with a null price, product code or store id ('' is not null)."""
    rows = read_price_rows(spark, sf_dir)
    return rows.where(F.col("precio").isNull() | F.col("producto_id").isNull() | F.col("sucursal_id").isNull())


def drop_rows_missing_both_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines kept unless both the product code and the store id are missing."""
    return read_price_rows(spark, sf_dir).na.drop("all", subset=["producto_id", "sucursal_id"])


def bad_length_product_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct product codes not 13 characters long (null included), with their line counts."""
    rows = read_price_rows(spark, sf_dir).where(~F.length("producto_id").eqNullSafe(13))
    return rows.groupBy("producto_id").agg(F.count("*").alias("rows")).select(
        "producto_id", F.length("producto_id").alias("length"), "rows"
    )


def first_price_rows(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` lines in landing order (a top-k, not a full sort)."""
    return read_price_rows(spark, sf_dir).orderBy(*_landing_order()).limit(n).select(*RAW_COLUMNS)


def distinct_store_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct store ids (null included) numbered in the order they are first seen."""
    rows = read_price_rows(spark, sf_dir)
    firsts = rows.groupBy("sucursal_id").agg(F.min(F.struct(*_landing_order())).alias("__first"))
    return assign_ids(firsts, "first_seen", [F.col("__first")]).select("sucursal_id", "first_seen")


def distinct_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct raw values of each price column per week, null counting as a value."""
    return distinct_counts(weeks_of(spark, sf_dir), ["semanaId"], PRICE_FIELDS)


def table_shape_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and columns of every delivered file and sheet, empty files included."""
    shapes = table_shape(first_deliveries(read_price_rows(spark, sf_dir)), ["file_name", "sheet"], len(PRICE_FIELDS))
    arrivals = read_table(spark, sf_dir, "file_arrivals").select("file_name").distinct()
    empty = arrivals.join(shapes.select("file_name"), "file_name", "left_anti").select(
        "file_name",
        F.lit(None).cast("string").alias("sheet"),
        F.lit(0).cast("long").alias("rows"),
        F.lit(len(PRICE_FIELDS)).cast("int").alias("columns"),
    )
    return shapes.unionByName(empty)


def null_percentage_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Percentage of null values per raw price column and week."""
    return null_percentage(weeks_of(spark, sf_dir), ["semanaId"], PRICE_FIELDS)


def priced_rows(weeks: DataFrame) -> DataFrame:
    """Week-tagged lines with a price, ``p`` the price as a double."""
    return weeks.where(~missing(F.col("precio"))).withColumn("p", price_as_double(F.col("precio"), F.col("file_name"), F.col("line_no")))


def week_modes(weeks: DataFrame) -> DataFrame:
    """``(semanaId, mode_precio, freq)``: most frequent numeric price of each week."""
    return column_mode(priced_rows(weeks), ["semanaId"], F.col("p"), "mode_precio")


def price_mode_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Most frequent price of each week, the value used to fill missing prices."""
    return week_modes(weeks_of(spark, sf_dir))


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type and non-null count of each price line column."""
    return profile_columns(read_price_rows(spark, sf_dir))


def describe_prices_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of prices per week."""
    return describe_numeric(priced_rows(weeks_of(spark, sf_dir)), ["semanaId"], F.col("p"))


def approx_price_quartiles_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate price quartiles per week, with exact counts."""
    return approx_quartiles(priced_rows(weeks_of(spark, sf_dir)), ["semanaId"], F.col("p"))


def float_like_code_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file: lines, product codes that look like floats, store ids that look like dates or are missing."""
    rows = first_deliveries(read_price_rows(spark, sf_dir))
    return rows.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.coalesce(F.col("producto_id").contains(".0"), F.lit(False))).alias("float_codes"),
        F.count_if(F.coalesce(F.col("sucursal_id").contains("00:00:00"), F.lit(True))).alias("date_like_stores"),
    )


def missing_key_rows(weeks: DataFrame) -> DataFrame:
    """Week-tagged lines with a missing product code or store id, tagged with error 0."""
    cond = F.col("producto_id").isNull() | F.col("sucursal_id").isNull()
    return quarantine(weeks, cond, 0).select(
        "file_name", "sheet", "line_no", "semanaId", "precio", "producto_id", "sucursal_id", "tipoError"
    )


def quarantine_missing_keys(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy lines missing a key to a side table (written to ``out_dir``) and read it back."""
    target = out_dir or scratch_dir(spark, "quarantine")
    missing_key_rows(weeks_of(spark, sf_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def impute_week_mode(weeks: DataFrame) -> DataFrame:
    """Fill missing prices with the week's most frequent price."""
    modes = sized_broadcast(materialise(week_modes(weeks).select("semanaId", "mode_precio")))
    joined = weeks.join(modes, "semanaId", "left")
    gap = missing(F.col("precio"))
    return joined.select(
        "file_name",
        "sheet",
        "line_no",
        "semanaId",
        F.when(gap, F.col("mode_precio")).otherwise(price_as_double(F.col("precio"), F.col("file_name"), F.col("line_no"))).alias("precio_filled"),
        gap.alias("imputed"),
    )


def impute_price_week_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return impute_week_mode(weeks_of(spark, sf_dir))


def impute_by_product(weeks: DataFrame) -> DataFrame:
    """Fill a missing price with the product's most frequent price that week, else the week's mode."""
    keyed = weeks.withColumn("__key", repair_product_code(F.col("producto_id")))
    priced = priced_rows(keyed)
    product_modes = column_mode(priced.where(F.col("__key").isNotNull()), ["semanaId", "__key"], F.col("p"), "__pm")
    product_modes = sized_broadcast(materialise(product_modes.select("semanaId", "__key", "__pm")))
    modes = sized_broadcast(materialise(week_modes(weeks).select("semanaId", "mode_precio")))
    joined = keyed.join(product_modes, ["semanaId", "__key"], "left").join(modes, "semanaId", "left")
    gap = missing(F.col("precio"))
    filled = (
        F.when(~gap, price_as_double(F.col("precio"), F.col("file_name"), F.col("line_no")))
        .when(F.col("__pm").isNotNull(), F.col("__pm"))
        .otherwise(F.col("mode_precio"))
    )
    source = (
        F.when(~gap, F.lit("given"))
        .when(F.col("__pm").isNotNull(), F.lit("product"))
        .when(F.col("mode_precio").isNotNull(), F.lit("week"))
    )
    return joined.select(
        "file_name", "sheet", "line_no", "semanaId", filled.alias("precio_filled"), source.alias("source")
    )


def impute_price_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return impute_by_product(weeks_of(spark, sf_dir))


def multi_token_store_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct store ids holding a second word, with their line counts."""
    rows = read_price_rows(spark, sf_dir).where(has_second_word(F.col("sucursal_id")))
    return rows.groupBy("sucursal_id").agg(F.count("*").alias("rows"))


def file_week_and_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Week and format of each delivered file, read from its name."""
    names = read_table(spark, sf_dir, "file_arrivals").select("file_name").distinct()
    return names.select(
        "file_name",
        week_from_filename(F.col("file_name")).alias("week"),
        format_from_filename(F.col("file_name")).alias("format"),
    )


def sheet_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each sheet of a multi-week workbook paired with the week it holds."""
    arrivals = read_table(spark, sf_dir, "file_arrivals")
    pairs = arrivals.select("file_name", F.explode("sheets").alias("sheet")).distinct()
    return pairs.select("file_name", "sheet", week_for_sheet(F.col("file_name"), F.col("sheet")).alias("week"))


def late_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivery with its lag behind the (last) week it covers and its delivery number."""
    arrivals = read_table(spark, sf_dir, "file_arrivals").select("file_name", "received_at")
    week = last_week_in_name(F.col("file_name"))
    # Whole days from 00:00 UTC of the week's date, independent of the session time zone.
    lag = F.floor(
        (F.unix_seconds(F.col("received_at")) - F.unix_date(F.col("week")).cast("long") * 86_400) / F.lit(86_400)
    ).cast("int")
    w = Window.partitionBy("file_name").orderBy("received_at")
    return (
        arrivals.withColumn("week", week)
        .withColumn("lag_days", lag)
        .withColumn("delivery", F.row_number().over(w).cast("int"))
        .withColumn("late", F.col("lag_days") > 7)
        .select("file_name", "received_at", "week", "lag_days", "delivery", "late")
    )


def describe_text_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency of each text column of the store file."""
    return describe_text(read_table(spark, sf_dir, "store_feed"), STORE_TEXT_COLUMNS)

