"""The price model predicts held-out prices far better than the week's most frequent price."""

from __future__ import annotations

from pricehouse.plans import price_model, prices


def test_model_beats_week_mode_on_held_out_rows(spark, sf_mid):
    rows = price_model.keyed_rows(prices.weeks_of(spark, sf_mid))
    result = price_model.holdout_errors(rows).first()
    assert result["rows"] > 1000
    assert result["mae_model"] < 0.5 * result["mae_week_mode"]


def test_every_missing_price_gets_a_prediction(spark, sf_small):
    predicted = price_model.predict_missing_prices(spark, sf_small)
    weeks = prices.weeks_of(spark, sf_small)
    gaps = weeks.where("precio IS NULL OR precio = ''").count()
    assert predicted.count() == gaps
    assert predicted.where("precio_predicted IS NULL OR precio_predicted <= 0").count() == 0
