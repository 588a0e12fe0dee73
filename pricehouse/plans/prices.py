"""Weekly price loads: from delivered price lines to numbered facts and rejects.

A price line is ``(file_name, sheet, line_no, received_at, precio,
producto_id, sucursal_id)``.  A file may be delivered more than once; only
each file's earliest delivery is loaded.  A *unit* is one ``(file_name,
sheet)`` pair: one weekly file, or one weekly sheet of a workbook.

Loading a unit (the weekly rules):

1. lines missing the product code or the store id are dropped;
2. product codes are repaired (``.0`` removed, zero-padded to 13) and store
   ids that are dates become ``Sin dato``;
3. the code is looked up in the product crosswalk, one row per distinct
   match (so an ambiguous source id fans out) and one null row when none;
4. every surviving row gets the next price id;
5. rows with a price and a known product are facts, the others rejects
   (code 0 missing price, code 1 unknown product; both faults give two
   rows with code 1).

The initial load of the first week skips steps 2 and 5.  Loading units one
after the other with ``LAST = highest id so far`` is the same as numbering
all loaded rows once in unit order, which is what happens here: one plan,
one range shuffle, no per-file driver loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehouse.functions.codes import NO_DATA, mask_date_like, repair_product_code, week_of_row
from pricehouse.functions.text import parse_number
from pricehouse.operators.ids import assign_ids
from pricehouse.operators.joins import join_null_safe, match_codes, sized_broadcast
from pricehouse.operators.quality import split_rejects
from pricehouse.plans.products import build_products, read_product_feed
from pricehouse.schema import (
    FACT_COLUMNS,
    FIRST_WEEK,
    MISSING_PRICE,
    REJECT_COLUMNS,
    UNKNOWN_PRODUCT,
    read_price_rows,
)
from pricehouse.session import materialise


# Columns of staged rows that the fact/reject split needs.
NUMBERED_COLUMNS = (
    "file_name", "sheet", "line_no", "precio", "producto_id", "sucursalId", "semanaId", "initial", "productoId"
)


@dataclass
class LoadResult:
    facts: DataFrame
    rejects: DataFrame
    numbered: DataFrame


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery, with that time as ``file_received``.

    The per-file summary is aggregated map-side (one row per file and task),
    materialised, and broadcast only when its row count is small enough.
    """
    firsts = rows.groupBy("file_name").agg(F.min("received_at").alias("file_received"))
    firsts = sized_broadcast(materialise(firsts))
    return rows.join(firsts, "file_name").where(F.col("received_at") == F.col("file_received"))


def combine_weeks_of(rows: DataFrame) -> DataFrame:
    """Earliest-delivery lines tagged with their week ``semanaId``."""
    return first_deliveries(rows).withColumn("semanaId", week_of_row(F.col("file_name"), F.col("sheet")))


def missing(c: Column) -> Column:
    """Null or empty text."""
    return F.coalesce(c, F.lit("")) == ""


def price_as_double(precio: Column, file_name: Column, line_no: Column) -> Column:
    """Parse a price; '' and null give null, other non-numeric text fails the load.

    A CASE (not ``coalesce``) keeps the error in its own branch, so filters
    on the result that the optimizer pushes down never evaluate it.
    """
    parsed = parse_number(precio)
    error = F.raise_error(
        F.concat(F.lit("non-numeric price '"), precio, F.lit("' in "), file_name, F.lit(" line "),
                 line_no.cast("string"))
    ).cast("double")
    return F.when(missing(precio), F.lit(None).cast("double")).when(parsed.isNull(), error).otherwise(parsed)


def match_lines(weeks: DataFrame, crosswalk: DataFrame, first_week: str | None = FIRST_WEEK) -> DataFrame:
    """Steps 1-3 over week-tagged earliest-delivery lines: drop, repair, look up.

    Still one row per line, with its matches as the array ``productoId``;
    ``initial`` marks rows of ``first_week``, which keep their raw keys.
    """
    kept = weeks.na.drop("any", subset=["producto_id", "sucursal_id"])
    initial = F.lit(False) if first_week is None else (F.col("semanaId") == F.lit(first_week))
    staged = kept.withColumn("initial", initial)
    staged = staged.withColumn(
        "code", F.when(F.col("initial"), F.col("producto_id")).otherwise(repair_product_code(F.col("producto_id")))
    ).withColumn(
        "sucursalId",
        F.when(F.col("initial"), F.col("sucursal_id")).otherwise(mask_date_like(F.col("sucursal_id"))),
    )
    return match_codes(staged, "code", crosswalk, "antiguoId", "productoId", "productoId")


def stage_rows(weeks: DataFrame, crosswalk: DataFrame, first_week: str | None = FIRST_WEEK) -> DataFrame:
    """``match_lines`` with one row per match, or one with no product."""
    lines = match_lines(weeks, crosswalk, first_week)
    return lines.withColumn("productoId", F.explode_outer("productoId"))


def place_lines(lines: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Add ``place``, one number in the order of the lines' units and then ``line_no``; also returns a bound above all.

    ``order`` sorts units by columns that all lines of a unit share.  Only the
    range of each unit's line numbers is gathered, so copies of a line have the
    same place and missing lines leave gaps.
    """
    unit = ["file_name", "received_at" if "received_at" in lines.columns else "file_received", "sheet"]
    shared = [c for c in ("file_received", "semanaId") if c in lines.columns and c not in unit]
    units = lines.groupBy(*unit, *shared).agg(F.min("line_no").cast("long").alias("lowest"), F.max("line_no").cast("long").alias("highest"))
    size = F.col("highest") - F.col("lowest") + 1
    # One row per unit.
    upto = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    units = materialise(units.select(*unit, "lowest", F.sum(size).over(upto).alias("upto"), size.alias("size")))
    shifts = units.select(*unit, (F.col("upto") - F.col("size") - F.col("lowest")).alias("shift"))
    placed = join_null_safe(lines, sized_broadcast(shifts), unit).withColumn("place", F.col("line_no") + F.col("shift")).drop("shift")
    return placed, units.agg(F.max("upto")).first()[0] or 1


def number_loaded_rows(
    weeks: DataFrame,
    crosswalk: DataFrame,
    first_week: str | None = FIRST_WEEK,
    by_arrival: bool = True,
    start: int = 1,
) -> DataFrame:
    """Steps 1-4 over week-tagged earliest-delivery lines, all units at once.

    ``first_week`` units (if any) come first, ordered by file and sheet, and
    keep their raw keys.  Other units follow, ordered by their file's
    earliest arrival (when ``by_arrival``), then file and sheet.  Within a
    unit rows follow ``line_no``; each line's matches follow each other by
    ``productoId``, also when the file repeats the line.
    """
    initial = F.lit(False) if first_week is None else F.col("semanaId") == first_week
    arrival = F.when(~initial, F.col("file_received")) if by_arrival else F.lit(None)
    order = [F.when(initial, 0).otherwise(1), arrival, F.col("file_name"), F.col("sheet")]
    placed, extent = place_lines(weeks, order)
    lines = match_lines(placed, crosswalk, first_week).select(*NUMBERED_COLUMNS, "file_received", "place")
    return assign_ids(lines, "precioId", ["place"], start=start, explode="productoId", columnar=True, extent=extent).drop("place")


def split_loaded(numbered: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Step 5: facts and rejects of staged rows (with ``precioId`` when numbered).

    ``keep`` names extra columns carried into both outputs.
    """
    has_ids = "precioId" in numbered.columns
    fact_cols = [c for c in FACT_COLUMNS if has_ids or c != "precioId"] + list(keep)
    reject_cols = [c for c in REJECT_COLUMNS if has_ids or c != "precioId"] + list(keep)
    # Both kinds of rows go through in one pass; no rule applies to the initial ones.
    weekly = ~F.col("initial")
    rules = [(weekly & missing(F.col("precio")), MISSING_PRICE), (weekly & F.col("productoId").isNull(), UNKNOWN_PRODUCT)]
    good, bad = split_rejects(numbered.where("initial IS NOT NULL"), rules)
    facts = good.withColumn(
        "precio", price_as_double(F.col("precio"), F.col("file_name"), F.col("line_no"))
    ).select(*fact_cols)
    return facts, bad.select(*reject_cols)


def load_rows(
    weeks: DataFrame,
    crosswalk: DataFrame,
    first_week: str | None = FIRST_WEEK,
    by_arrival: bool = True,
    start: int = 1,
) -> LoadResult:
    numbered = number_loaded_rows(weeks, crosswalk, first_week, by_arrival, start)
    facts, rejects = split_loaded(numbered)
    return LoadResult(facts=facts, rejects=rejects, numbered=numbered)


def crosswalk_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_products(read_product_feed(spark, sf_dir)).producto_auxiliar


def weeks_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return combine_weeks_of(read_price_rows(spark, sf_dir))


def loaded_prices(spark: SparkSession, sf_dir: str) -> LoadResult:
    """Facts and rejects of the whole build: first week, then every later unit in arrival order."""
    return load_rows(weeks_of(spark, sf_dir), crosswalk_of(spark, sf_dir))


# -- queries ------------------------------------------------------------------


def combine_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All weekly files as one week-tagged table of raw lines (earliest deliveries)."""
    return weeks_of(spark, sf_dir).select(
        "file_name", "sheet", "line_no", "precio", "producto_id", "sucursal_id", "semanaId"
    )


def price_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts of the whole warehouse build, computed without writing the warehouse."""
    return loaded_prices(spark, sf_dir).facts


def fact_values(
    spark: SparkSession, sf_dir: str, store: str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The build's facts without their ids: which rows become facts does not depend on numbering.

    Reports that only aggregate facts use this and skip the range shuffle of
    the numbering.  With ``store``, only that store's facts are produced and
    the store filter reaches the Parquet scan (a repaired or raw store id
    equals an ordinary id only when the raw id already does).  ``keep`` names
    columns of the staged rows (such as ``file_received``) to carry along.
    """
    weeks = weeks_of(spark, sf_dir)
    if store is not None and store != NO_DATA and "00:00:00" not in store:
        weeks = weeks.where(F.col("sucursal_id") == F.lit(store))
    facts, _ = split_loaded(stage_rows(weeks, crosswalk_of(spark, sf_dir)), keep=keep)
    return facts if store is None else facts.where(F.col("sucursalId") == F.lit(store))


def repair_price_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every price line with its product code and store id repaired."""
    rows = read_price_rows(spark, sf_dir)
    return rows.select(
        "file_name",
        "sheet",
        "line_no",
        "received_at",
        repair_product_code(F.col("producto_id")).alias("producto_id"),
        mask_date_like(F.col("sucursal_id")).alias("sucursal_id"),
    )


def number_price_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gap-free ids for every line with both keys, in landing order, every delivery counted."""
    rows = read_price_rows(spark, sf_dir).na.drop("any", subset=["producto_id", "sucursal_id"])
    rows, extent = place_lines(
        rows.select("file_name", "sheet", "line_no", "received_at"), [F.col("received_at"), F.col("file_name"), F.col("sheet")]
    )
    return assign_ids(rows, "precioId", ["place"], columnar=True, extent=extent).drop("place")


def next_price_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First price id the next load may issue: 1 + highest issued id over facts and rejects."""
    loaded = loaded_prices(spark, sf_dir)
    return loaded.numbered.agg((F.coalesce(F.max("precioId"), F.lit(0)) + 1).cast("long").alias("next_id"))


def last_price_id_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price id of the fact with the highest product id (ties: highest price id)."""
    facts = price_facts(spark, sf_dir)
    return facts.orderBy(F.col("productoId").desc_nulls_last(), F.col("precioId").desc()).limit(1).select(
        "precioId", "productoId"
    )
