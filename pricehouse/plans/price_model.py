"""Predicting missing prices from product, store and week.

The week's most frequent price ignores what is being priced.  This model
learns an additive effect per product, per store and per week on the log
of the price:

    log(precio) ~ mu + product[p] + store[s] + week[w]

fitted by backfitting: each round re-estimates one family of effects as
the shrunk mean residual of its rows, holding the others fixed.  Every
step is a grouped aggregate over the priced rows plus joins with effect
tables that are as small as the product catalogue, the store list and the
calendar.  Prediction falls back to zero for an effect never seen in
training (an unknown product gets the store and week effects only).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.codes import mask_date_like, repair_product_code
from pricehouse.operators.joins import sized_broadcast
from pricehouse.plans.prices import price_as_double, weeks_of
from pricehouse.plans.profiles import week_modes
from pricehouse.session import materialise

EFFECTS = (("product", "__product"), ("store", "__store"), ("week", "semanaId"))


@dataclass
class PriceModel:
    mu: float
    effects: dict[str, DataFrame]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``precio_predicted`` to rows keyed like ``keyed_rows``."""
        out = rows
        for name, key in EFFECTS:
            out = out.join(sized_broadcast(self.effects[name]), key, "left")
        log_price = F.lit(self.mu)
        for name, _ in EFFECTS:
            log_price = log_price + F.coalesce(F.col(f"eff_{name}"), F.lit(0.0))
        return out.withColumn("precio_predicted", F.exp(log_price)).drop(*[f"eff_{n}" for n, _ in EFFECTS])


def keyed_rows(weeks: DataFrame) -> DataFrame:
    """Week-tagged lines with repaired product and store keys and ``p`` the price (null when missing)."""
    return weeks.select(
        "file_name",
        "sheet",
        "line_no",
        "semanaId",
        repair_product_code(F.col("producto_id")).alias("__product"),
        mask_date_like(F.col("sucursal_id")).alias("__store"),
        price_as_double(F.col("precio"), F.col("file_name"), F.col("line_no")).alias("p"),
    )


def fit(rows: DataFrame, rounds: int = 4, shrink: float = 5.0) -> PriceModel:
    """Fit the additive log-price model on rows with a positive price."""
    train = materialise(rows.where(F.col("p") > 0).withColumn("y", F.log("p")))
    mu = train.agg(F.avg("y")).first()[0]
    if mu is None:
        raise ValueError("no priced rows to learn from")
    effects = {
        name: train.select(key).distinct().withColumn(f"eff_{name}", F.lit(0.0)) for name, key in EFFECTS
    }
    effects = {name: materialise(df) for name, df in effects.items()}
    for _ in range(rounds):
        for name, key in EFFECTS:
            others = F.lit(0.0)
            joined = train
            for other, other_key in EFFECTS:
                if other == name:
                    continue
                joined = joined.join(sized_broadcast(effects[other]), other_key, "left")
                others = others + F.coalesce(F.col(f"eff_{other}"), F.lit(0.0))
            resid = joined.select(key, (F.col("y") - F.lit(mu) - others).alias("r"))
            fitted = resid.groupBy(key).agg((F.sum("r") / (F.count("*") + F.lit(shrink))).alias(f"eff_{name}"))
            effects[name] = materialise(fitted)
    return PriceModel(mu=mu, effects=effects)


def holdout_split(rows: DataFrame, fraction: float = 0.1, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split priced rows deterministically by a hash of their position (train, held out)."""
    bucket = F.abs(F.xxhash64("file_name", "sheet", "line_no", F.lit(seed))) % 1000
    held = bucket < int(fraction * 1000)
    return rows.where(~held), rows.where(held)


def holdout_errors(rows: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Mean absolute error on held-out priced rows: this model against the week-mode rule."""
    priced = rows.where(F.col("p").isNotNull())
    train, test = holdout_split(priced, fraction)
    model = fit(train)
    modes = week_modes(train.withColumn("precio", F.col("p").cast("string")))
    scored = model.predict(test).join(sized_broadcast(modes.select("semanaId", "mode_precio")), "semanaId", "left")
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("precio_predicted") - F.col("p"))).alias("mae_model"),
        F.avg(F.abs(F.col("mode_precio") - F.col("p"))).alias("mae_week_mode"),
    )


def predict_missing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted price of every line whose price is missing, from a model fitted on the priced lines."""
    rows = keyed_rows(weeks_of(spark, sf_dir))
    model = fit(rows)
    gaps = rows.where(F.col("p").isNull())
    return model.predict(gaps).select(
        "file_name",
        "sheet",
        "line_no",
        "semanaId",
        F.col("__product").alias("producto_id"),
        F.col("__store").alias("sucursal_id"),
        "precio_predicted",
    )
