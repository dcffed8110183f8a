"""Linear quantile regression as a short series of weighted least-squares fits.

The loss of a quantile has a kink that least squares can't follow. Around the current
residuals it lies below a parabola that touches it there; the lowest point of the sum of those
parabolas is a weighted least-squares fit, and moving there never raises the loss.
Each round is one pass over the rows; only the coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_RESIDUAL = 0.01


def quantile_loss(residual: Column, quantile: float) -> Column:
    """``quantile`` times a residual above 0, 1 - ``quantile`` times the size of one below."""
    return F.greatest(residual * quantile, residual * (quantile - 1))


def fit_quantile(rows: DataFrame, quantile: float, features: str = "features", label: str = "label", rounds: int = 30, least_gain: float = 1e-3) -> LinearRegressionModel:
    """A linear model of the ``quantile`` of ``label`` given the vector ``features``.

    Stops when a round lowers the mean loss by less than the share ``least_gain``. ``rows`` are read once or
    twice a round, so they should be stored or cheap to compute.
    """
    fit = LinearRegression(featuresCol=features, labelCol="__target", weightCol="__weight", solver="normal", regParam=1e-6)
    model = fit.fit(rows.withColumn("__target", F.col(label)).withColumn("__weight", F.lit(1.0)))
    best, least = model, None
    for _ in range(rounds):
        missed = model.transform(rows).withColumn("__residual", F.col(label) - F.col("prediction")).drop("prediction")
        loss = missed.agg(F.avg(quantile_loss(F.col("__residual"), quantile))).first()[0]
        if least is not None and loss > least * (1 - least_gain):
            return model if loss < least else best
        best, least = model, loss
        size = F.abs("__residual") + LEAST_RESIDUAL
        model = fit.fit(missed.withColumn("__weight", 1 / size).withColumn("__target", F.col(label) + (2 * quantile - 1) * size))
    return model
