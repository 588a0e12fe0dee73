"""Business reports over the loaded price facts.

Every report is a grouped aggregate: Spark combines partial aggregates in
each task before the shuffle, so a hot store or product (one store holds a
tenth of all prices) costs one partial row per task, not one huge task.
Dimension lookups (stores, products, brands) come from fixed-size
catalogues and are broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehouse.functions.codes import (
    NO_DATA,
    chain_from_store_id,
    mask_date_like,
    repair_product_code,
    week_from_filename,
)
from pricehouse.operators.joins import match_codes, sized_broadcast
from pricehouse.plans.prices import crosswalk_of, fact_values, loaded_prices, missing, price_as_double, stage_rows, weeks_of
from pricehouse.plans.products import build_products, read_product_feed
from pricehouse.plans.stores import build_stores, read_store_feed
from pricehouse.schema import BUSIEST_STORE, read_price_rows, read_table


def average_by_store(facts: DataFrame, store: str | None = BUSIEST_STORE) -> DataFrame:
    """``(sucursalId, n, avg_precio)`` over facts with a price, for one store or all."""
    priced = facts.where(F.col("precio").isNotNull())
    if store is not None:
        priced = priced.where(F.col("sucursalId") == F.lit(store))
    return priced.groupBy("sucursalId").agg(
        F.count("*").alias("n"), F.avg("precio").alias("avg_precio")
    )


def store_average_price(spark: SparkSession, sf_dir: str, store: str | None = BUSIEST_STORE) -> DataFrame:
    """The business query: mean loaded price at one store (``store=None``: every store)."""
    return average_by_store(fact_values(spark, sf_dir, store), store)


def weekly_rule_rows(weeks: DataFrame, crosswalk: DataFrame, store: str | None = None) -> DataFrame:
    """Lines the weekly load would turn into facts, without numbering them.

    Null keys dropped, keys repaired, codes expanded through the crosswalk,
    rows with a missing price or an unknown product set aside.
    """
    kept = weeks.na.drop("any", subset=["producto_id", "sucursal_id"])
    if store is not None and "00:00:00" not in store:
        # A repaired id equals ``store`` only if the raw id already did.
        kept = kept.where(F.col("sucursal_id") == F.lit(store))
    kept = kept.select(
        "precio",
        "file_name",
        "line_no",
        repair_product_code(F.col("producto_id")).alias("code"),
        mask_date_like(F.col("sucursal_id")).alias("sucursalId"),
    )
    if store is not None:
        kept = kept.where(F.col("sucursalId") == F.lit(store))
    matched = match_codes(kept, "code", crosswalk, "antiguoId", "productoId", "productoId")
    expanded = matched.withColumn("productoId", F.explode_outer("productoId"))
    return expanded.where(~missing(F.col("precio")) & F.col("productoId").isNotNull()).select(
        price_as_double(F.col("precio"), F.col("file_name"), F.col("line_no")).alias("precio"), "productoId", "sucursalId"
    )


def store_average_from_raw(spark: SparkSession, sf_dir: str, store: str | None = BUSIEST_STORE) -> DataFrame:
    """From raw price lines to a store's mean price under the weekly load rules."""
    rows = weekly_rule_rows(weeks_of(spark, sf_dir), crosswalk_of(spark, sf_dir), store)
    return average_by_store(rows, store)


def chain_average_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean loaded price per chain (``N-M`` of the store id) and week."""
    facts = fact_values(spark, sf_dir).where(F.col("precio").isNotNull())
    chained = facts.select(chain_from_store_id(F.col("sucursalId")).alias("chain"), "semanaId", "precio")
    return (
        chained.where(F.col("chain").isNotNull())
        .groupBy("chain", "semanaId")
        .agg(F.count("*").alias("n"), F.avg("precio").alias("avg_precio"))
    )


def province_average_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean loaded price per province and week, through the store and locality dimensions."""
    stores = build_stores(read_store_feed(spark, sf_dir))
    store_province = (
        stores.sucursal.select("sucursalId", "localidadId")
        .join(sized_broadcast(stores.localidad.select("localidadId", "provinciaId")), "localidadId")
        .join(sized_broadcast(stores.provincia), "provinciaId")
        .select("sucursalId", "provincia")
    )
    facts = fact_values(spark, sf_dir).where(F.col("precio").isNotNull())
    joined = facts.join(sized_broadcast(store_province), "sucursalId")
    return joined.groupBy("provincia", "semanaId").agg(F.count("*").alias("n"), F.avg("precio").alias("avg_precio"))


def brand_average_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price level per brand and week: count, mean, min and max."""
    products = build_products(read_product_feed(spark, sf_dir))
    product_brand = products.producto.select("productoId", "marcaId").join(sized_broadcast(products.marca), "marcaId")
    facts = fact_values(spark, sf_dir).where(F.col("precio").isNotNull() & F.col("productoId").isNotNull())
    joined = facts.join(sized_broadcast(product_brand.select("productoId", "marca")), "productoId")
    return joined.groupBy("marca", "semanaId").agg(
        F.count("*").alias("n"),
        F.avg("precio").alias("avg_precio"),
        F.min("precio").alias("min_precio"),
        F.max("precio").alias("max_precio"),
    )


def reject_summary_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file: lines, lines dropped for null keys, missing prices, unknown products, clean lines."""
    weeks = weeks_of(spark, sf_dir)
    known = crosswalk_of(spark, sf_dir).select(F.col("antiguoId").alias("code")).where(F.col("code").isNotNull())
    known = sized_broadcast(known.distinct().withColumn("known", F.lit(True)))
    lines = weeks.select(
        "file_name",
        (F.col("producto_id").isNull() | F.col("sucursal_id").isNull()).alias("null_key"),
        missing(F.col("precio")).alias("no_price"),
        repair_product_code(F.col("producto_id")).alias("code"),
    ).join(known, "code", "left")
    ok = ~F.col("null_key")
    unknown = ok & F.col("known").isNull()
    no_price = ok & F.col("no_price")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("null_key")).alias("null_keys"),
        F.count_if(no_price).alias("missing_price"),
        F.count_if(unknown).alias("unknown_product"),
        F.count_if(ok & ~F.col("no_price") & F.col("known").isNotNull()).alias("clean"),
    )


def weekly_store_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per week: fact rows, known stores with facts, distinct products with facts."""
    store_ids = read_table(spark, sf_dir, "store_feed").select(F.col("id").alias("sucursalId"), F.lit(True).alias("known"))
    facts = fact_values(spark, sf_dir).join(sized_broadcast(store_ids), "sucursalId", "left")
    return facts.groupBy("semanaId").agg(
        F.count("*").alias("facts"),
        F.count_distinct(F.when(F.col("known"), F.col("sucursalId"))).alias("stores"),
        F.count_distinct("productoId").alias("products"),
    )


def product_price_spread_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product and week: facts, stores, min, max and mean price."""
    facts = fact_values(spark, sf_dir).where(F.col("precio").isNotNull() & F.col("productoId").isNotNull())
    return facts.groupBy("productoId", "semanaId").agg(
        F.count("*").alias("n"),
        F.count_distinct("sucursalId").alias("stores"),
        F.min("precio").alias("min_precio"),
        F.max("precio").alias("max_precio"),
        F.avg("precio").alias("avg_precio"),
    )


def week_over_week_price_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relative change of each product's mean price at each store from its previous priced week.

    The window runs over weekly means, so each (product, store) partition
    holds at most one row per week.
    """
    facts = fact_values(spark, sf_dir).where(
        F.col("precio").isNotNull() & F.col("productoId").isNotNull() & (F.col("sucursalId") != NO_DATA)
    )
    weekly = facts.groupBy("productoId", "sucursalId", "semanaId").agg(F.avg("precio").alias("avg_precio"))
    w = Window.partitionBy("productoId", "sucursalId").orderBy("semanaId")
    prev_avg = F.lag("avg_precio").over(w)
    return weekly.select(
        "productoId",
        "sucursalId",
        "semanaId",
        "avg_precio",
        F.lag("semanaId").over(w).alias("prev_semanaId"),
        F.when(prev_avg != 0, F.col("avg_precio") / prev_avg - 1).alias("pct_change"),
    )


def unknown_product_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw product codes rejected as unknown: lines and the first and last week they occur.

    A weekly row with no crosswalk match yields its code-1 rejects from one
    numbered row, so lines are counted on the staged rows, without ids.
    """
    staged = stage_rows(weeks_of(spark, sf_dir), crosswalk_of(spark, sf_dir))
    unknown = staged.where(~F.col("initial") & F.col("productoId").isNull())
    return unknown.groupBy("producto_id").agg(
        F.count("*").alias("lines"),
        F.min("semanaId").alias("first_week"),
        F.max("semanaId").alias("last_week"),
    )


def price_rows_per_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price lines and distinct weeks of every store of the store file, zero when none."""
    rows = read_price_rows(spark, sf_dir).where(F.col("sucursal_id").isNotNull())
    per_store = rows.groupBy(F.col("sucursal_id").alias("sucursalId")).agg(
        F.count("*").alias("rows"), F.count_distinct(week_from_filename(F.col("file_name"))).alias("weeks")
    )
    stores = read_table(spark, sf_dir, "store_feed").select(F.col("id").alias("sucursalId"))
    return stores.join(per_store, "sucursalId", "left").select(
        "sucursalId",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("weeks"), F.lit(0)).cast("long").alias("weeks"),
    )


def approx_distinct_products_by_store(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per store: exact fact count and a HyperLogLog++ estimate of distinct products."""
    facts = fact_values(spark, sf_dir).where(F.col("productoId").isNotNull())
    return facts.groupBy("sucursalId").agg(
        F.count("*").alias("facts"), F.approx_count_distinct("productoId", rsd).alias("products")
    )



def flag_price_outliers(facts: DataFrame, k: float = 5.0) -> DataFrame:
    """Facts whose price is not positive or lies more than ``k`` robust deviations from its product's weekly median.

    The robust deviation is 1.4826 x the median absolute deviation (the
    standard deviation for normal data), floored at 1 % of the median so a
    product with one dominant price does not flag every other price.  Both
    medians are exact and taken over the same (product, week) windows, so the
    facts are read, shuffled and sorted once.
    """
    priced = facts.where("precio IS NOT NULL AND productoId IS NOT NULL AND semanaId IS NOT NULL")
    same = Window.partitionBy("productoId", "semanaId")
    with_median = priced.withColumn("median_precio", F.percentile("precio", 0.5).over(same))
    scored = with_median.withColumn("mad", F.percentile(F.abs(F.col("precio") - F.col("median_precio")), 0.5).over(same))
    scale = F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(0.01) * F.abs(F.col("median_precio")))
    reason = (
        F.when(F.col("precio") <= 0, F.lit("not_positive"))
        .when(F.abs(F.col("precio") - F.col("median_precio")) > F.lit(k) * scale, F.lit("far_from_median"))
    )
    return scored.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "precioId", "productoId", "sucursalId", "semanaId", "precio", "median_precio", "mad", "reason"
    )


def price_outliers_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loaded prices that are not positive or far outside their product's range that week."""
    return flag_price_outliers(loaded_prices(spark, sf_dir).facts)


def chained_price_index(facts: DataFrame, base: float = 100.0) -> DataFrame:
    """``(sucursalId, semanaId, matched_products, price_index)``: a chained index of each store's prices.

    Each store week is compared with the store's previous priced week over the
    products priced in both (a matched basket): the step is the geometric mean
    of the products' mean-price ratios.  Steps are chained from ``base`` at the
    store's first week; a week with no matched product repeats the last level.
    Every window runs over per-store weekly rows, at most one per week.
    """
    priced = facts.where(
        (F.col("precio") > 0) & F.col("productoId").isNotNull() & (F.col("sucursalId") != NO_DATA)
    )
    weekly = priced.groupBy("productoId", "sucursalId", "semanaId").agg(F.avg("precio").alias("avg_precio"))
    store_weeks = weekly.select("sucursalId", "semanaId").distinct().withColumn(
        "store_prev", F.lag("semanaId").over(Window.partitionBy("sucursalId").orderBy("semanaId"))
    )
    by_product = Window.partitionBy("productoId", "sucursalId").orderBy("semanaId")
    steps = weekly.select(
        "productoId",
        "sucursalId",
        "semanaId",
        F.log(F.col("avg_precio") / F.lag("avg_precio").over(by_product)).alias("log_ratio"),
        F.lag("semanaId").over(by_product).alias("product_prev"),
    )
    matched = steps.join(store_weeks, ["sucursalId", "semanaId"]).where(
        F.col("product_prev") == F.col("store_prev")
    )
    step = matched.groupBy("sucursalId", "semanaId").agg(
        F.count("*").alias("matched_products"), F.avg("log_ratio").alias("log_step")
    )
    chained = store_weeks.join(step, ["sucursalId", "semanaId"], "left").withColumn(
        "cum", F.sum(F.coalesce(F.col("log_step"), F.lit(0.0))).over(
            Window.partitionBy("sucursalId").orderBy("semanaId").rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    return chained.select(
        "sucursalId",
        "semanaId",
        F.coalesce(F.col("matched_products"), F.lit(0)).cast("long").alias("matched_products"),
        (F.lit(base) * F.exp("cum")).alias("price_index"),
    )


def store_price_index_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chained price index of every store and week over matched baskets of products."""
    return chained_price_index(fact_values(spark, sf_dir))


def late_file_effect(facts: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How much each store's weekly mean price moves when late-landing files are counted.

    ``facts`` carries ``file_received``, when the fact's file first landed.  A
    fact is late when its file landed more than ``late_after_days`` whole days
    after 00:00 UTC of its week.  One row per (store, week) with facts:
    counts and means with every fact and with on-time facts only, and the
    difference of the two means (null when the week has no on-time fact).
    """
    priced = facts.where(F.col("precio").isNotNull())
    week_start = F.unix_date(F.to_date("semanaId", "yyyyMMdd")).cast("long") * 86_400
    lag_days = F.floor((F.unix_seconds(F.col("file_received")) - week_start) / F.lit(86_400))
    on_time = lag_days <= late_after_days
    summary = priced.groupBy("sucursalId", "semanaId").agg(
        F.count("*").alias("n_all"),
        F.avg("precio").alias("avg_all"),
        F.count_if(on_time).alias("n_on_time"),
        F.avg(F.when(on_time, F.col("precio"))).alias("avg_on_time"),
    )
    return summary.withColumn("late_effect", F.col("avg_all") - F.col("avg_on_time"))


def late_file_effect_on_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per store and week: mean price with and without files that landed late, and the difference."""
    return late_file_effect(fact_values(spark, sf_dir, keep=("file_received",)))
