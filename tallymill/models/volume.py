"""A linear regression, pooled across all symbols, that predicts the next trading day's volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, lag, lit, log, struct, var_pop

from tallymill.checkpoints import snapshot
from tallymill.functions.aggregates import correlation

# Features whose squared correlation is this close to 1 are collinear up to floating-point error.
_COLLINEAR = 1e-12


def volume_examples(prices: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, log_volume, last_volume, last_high)``, the last three as natural logarithms.

    Each day with a positive high and volume is paired with the symbol's previous such day. A restated day uses
    its maximum high and maximum volume.
    """
    window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        prices.where("trade_date IS NOT NULL AND high_price > 0 AND volume > 0")
        .groupBy("symbol", "trade_date")
        .agg(
            log(F.max("volume")).alias("log_volume"),
            log(F.max("high_price")).alias("log_high"),
        )
        .withColumns(
            {
                "last_volume": lag("log_volume").over(window),
                "last_high": lag("log_high").over(window),
            }
        )
        .where("last_volume IS NOT NULL")
        .drop("log_high")
    )


def next_volume_model(prices: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, log_volume, predicted)`` for the latest year, training on all earlier years.

    ``predicted`` is null if the training data has no unique least-squares solution.
    """
    year = F.year("trade_date")
    examples = snapshot(volume_examples(prices), test_year=F.max(year))
    test_year = lit(examples.metrics["test_year"])
    predicted = _fit_least_squares(
        examples.rows.where(year < test_year), "log_volume", "last_volume", "last_high"
    )
    test_df = examples.rows.where(year == test_year)
    return test_df.select(
        "symbol", "trade_date", "log_volume", predicted.alias("predicted")
    )


def _fit_least_squares(train_df: DataFrame, y: str, a: str, b: str) -> Column:
    """Regress ``y`` on ``a`` and ``b`` using single-pass means and covariances, and return the prediction column."""
    moments = train_df.agg(
        struct(avg(y).alias("y"), avg(a).alias("a"), avg(b).alias("b")).alias("mean"),
        var_pop(a).alias("aa"),
        var_pop(b).alias("bb"),
        covar_pop(a, b).alias("ab"),
        covar_pop(a, y).alias("ay"),
        covar_pop(b, y).alias("by"),
        correlation(a, b).alias("r"),
    ).first()
    if moments.r is None or 1 - moments.r**2 < _COLLINEAR:
        return lit(None).cast("double")
    determinant = moments.aa * moments.bb - moments.ab**2
    weight_a = (moments.ay * moments.bb - moments.by * moments.ab) / determinant
    weight_b = (moments.by * moments.aa - moments.ay * moments.ab) / determinant
    return (
        moments.mean.y
        + weight_a * (col(a) - moments.mean.a)
        + weight_b * (col(b) - moments.mean.b)
    )
