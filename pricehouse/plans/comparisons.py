"""Prices compared over time and between stores.

All of these first reduce the facts to one price per product, store (or
chain) and week.  That table is bounded by the catalogues and the weeks, not by the
number of deliveries, and no later step groups more than one product's weeks
at one store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehouse.functions.codes import NO_DATA, chain_from_store_id
from pricehouse.operators.joins import sized_broadcast
from pricehouse.plans.prices import fact_values, price_facts
from pricehouse.plans.stores import build_stores, read_store_feed
from pricehouse.session import materialise

EARTH_KM = 6371.0
#: Allowance for rounding when coordinates are put into cells.
_SLACK_KM = 0.001


def price_periods(facts: DataFrame) -> DataFrame:
    """From when until when each product kept its price at each store.

    A pair's price in a week is that of its fact with the highest id.  A
    period is a run of priced weeks with equal price; weeks without a price
    don't end it.  ``valid_to`` is the start of the pair's next period, null for
    the last one, and ``weeks`` the number of priced weeks.
    """
    known = facts.where(F.col("precio").isNotNull() & F.col("productoId").isNotNull() & (F.col("sucursalId") != NO_DATA))
    weekly = known.groupBy("productoId", "sucursalId", "semanaId").agg(F.max_by("precio", "precioId").alias("precio"))
    pair = Window.partitionBy("productoId", "sucursalId")
    by_week = pair.orderBy("semanaId")
    marked = weekly.select(
        "*",
        (~F.lag("precio").over(by_week).eqNullSafe(F.col("precio"))).alias("opens"),
        F.row_number().over(by_week).alias("n"),
        F.count("*").over(pair).alias("all"),
    )
    after = F.coalesce(F.lead("n").over(by_week), F.col("all") + 1)
    return marked.where("opens").select(
        "productoId", "sucursalId", F.col("semanaId").alias("valid_from"), F.lead("semanaId").over(by_week).alias("valid_to"), "precio",
        (after - F.col("n")).alias("weeks"),
    )


def chain_price_changes(facts: DataFrame) -> DataFrame:
    """How each chain's prices moved since its previous priced week, over the products it priced in both.

    ``price_ratio`` is the geometric mean of the products' price ratios, 1.02
    meaning 2 % dearer; it is null where ``products`` is 0.
    """
    chained = facts.where("precio > 0 AND productoId IS NOT NULL").withColumn("chain", chain_from_store_id(F.col("sucursalId")))
    priced = chained.where("chain IS NOT NULL").groupBy("chain", "productoId", "semanaId").agg(F.avg("precio").alias("precio"))
    priced = materialise(priced)
    weeks = priced.select("chain", "semanaId").distinct()
    weeks = weeks.withColumn("prev_semanaId", F.lag("semanaId").over(Window.partitionBy("chain").orderBy("semanaId")))
    before = Window.partitionBy("chain", "productoId").orderBy("semanaId")
    pairs = priced.withColumns({"last_week": F.lag("semanaId").over(before), "last_price": F.lag("precio").over(before)})
    pairs = pairs.join(sized_broadcast(materialise(weeks)), ["chain", "semanaId"])
    ratio = F.when(F.col("last_week") == F.col("prev_semanaId"), F.log(F.col("precio") / F.col("last_price")))
    return pairs.groupBy("chain", "semanaId", "prev_semanaId").agg(F.count(ratio).alias("products"), F.exp(F.avg(ratio)).alias("price_ratio"))


def _placed(stores: DataFrame) -> DataFrame:
    """Stores with known coordinates, in radians."""
    known = stores.where("latitud IS NOT NULL AND longitud IS NOT NULL")
    return known.select("sucursalId", F.radians("latitud").alias("lat"), F.radians("longitud").alias("lng"))


def _point() -> dict[str, Column]:
    """``lat`` and ``lng`` as a point in space, in kilometres from the earth's centre."""
    x, y, z = F.cos("lat") * F.cos("lng"), F.cos("lat") * F.sin("lng"), F.sin("lat")
    return {"x": EARTH_KM * x, "y": EARTH_KM * y, "z": EARTH_KM * z}


def _distance(lat: Column, lng: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in kilometres."""
    half = F.pow(F.sin((lat - lat2) / 2), 2) + F.cos(lat) * F.cos(lat2) * F.pow(F.sin((lng - lng2) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearby_stores(stores: DataFrame, km: float) -> DataFrame:
    """``(sucursalId, other, distance_km)`` for stores at most ``km`` apart, each with itself at distance 0.

    Places are points in space, put into cubes with edges of ``km``: two that
    are close on the globe lie in the same cube or in neighbouring ones, at the date
    line and the poles too.  The exact distance then decides.
    """
    point = _point()
    edge = km + _SLACK_KM
    cells = _placed(stores).withColumns({axis: F.floor(value / edge) for axis, value in point.items()})
    around = cells
    for axis in point:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = cells.select(F.col("sucursalId").alias("other"), F.col("lat").alias("lat2"), F.col("lng").alias("lng2"), *point)
    distance = _distance(*map(F.col, ("lat", "lng", "lat2", "lng2")))
    return around.join(others, list(point)).select("sucursalId", "other", distance.alias("distance_km")).where(F.col("distance_km") <= km)


def store_blocks(stores: DataFrame, km: float) -> DataFrame:
    """Each store's place, the block of space it lies in (``home``), and the ``blocks`` with stores that it may be near to.

    Every store at most ``km`` away has its home among ``blocks``.
    """
    reach, point = km + _SLACK_KM, _point()
    edge = 3 * reach  # larger blocks need fewer copies of an offer, but hold more stores that are too far away
    placed = _placed(stores).distinct().withColumns(point)
    placed = placed.withColumn("home", F.xxhash64(*(F.floor(F.col(axis) / edge) for axis in point)))
    around = placed
    for axis in point:
        around = around.withColumn(axis, F.explode(F.sequence(F.floor((F.col(axis) - reach) / edge), F.floor((F.col(axis) + reach) / edge))))
    around = around.withColumn("block", F.xxhash64(*point)).join(placed.select(F.col("home").alias("block")).distinct(), "block")
    return around.groupBy("sucursalId", "lat", "lng", "home").agg(F.collect_set("block").alias("blocks"))


def cheapest_nearby(facts: DataFrame, stores: DataFrame, km: float = 10.0) -> DataFrame:
    """For each product a store sells in a week, the cheapest store within ``km``, itself included.

    Ties go to the store itself, then to the nearest one, then to the smallest id.
    Only the offers are shuffled, by product and week.  Stores are then compared
    where they are, block by block, and only if both sell the product.
    """
    places = sized_broadcast(materialise(store_blocks(stores, km)))
    offers = facts.where("precio > 0 AND productoId IS NOT NULL").select("semanaId", "productoId", "sucursalId", "precio")
    offers = offers.repartition("semanaId", "productoId").groupBy("semanaId", "productoId", "sucursalId").agg(F.min("precio").alias("precio"))
    copies = offers.join(places, "sucursalId").withColumn("block", F.explode("blocks"))
    offer = F.struct("sucursalId", "precio", "lat", "lng")
    blocks = copies.groupBy("semanaId", "productoId", "block").agg(
        F.collect_list(F.when(F.col("home") == F.col("block"), offer)).alias("here"), F.collect_list(offer).alias("around")
    )
    pairs = blocks.withColumn("a", F.explode("here")).withColumn("b", F.explode("around"))
    own = F.col("a.sucursalId") == F.col("b.sucursalId")
    pairs = pairs.select(
        "semanaId", "productoId", "a.sucursalId", F.when(own, F.col("a.precio")).alias("own"), F.col("b.precio").alias("precio"), (~own).alias("away"),
        _distance(*map(F.col, ("a.lat", "a.lng", "b.lat", "b.lng"))).alias("distance_km"), F.col("b.sucursalId").alias("other"),
    ).where(F.col("distance_km") <= km)
    best = F.min(F.struct("precio", "away", "distance_km", "other")).alias("best")
    return pairs.groupBy("semanaId", "productoId", "sucursalId").agg(F.min("own").alias("precio"), best).select(
        "semanaId", "productoId", "sucursalId", "precio", F.col("best.precio").alias("best_precio"),
        F.col("best.other").alias("best_sucursalId"), "best.distance_km",
    )


# -- queries ------------------------------------------------------------------


def price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return price_periods(price_facts(spark, sf_dir))


def price_change_by_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return chain_price_changes(fact_values(spark, sf_dir))


def cheapest_nearby_store(spark: SparkSession, sf_dir: str, km: float = 10.0) -> DataFrame:
    return cheapest_nearby(fact_values(spark, sf_dir), build_stores(read_store_feed(spark, sf_dir)).sucursal, km)
