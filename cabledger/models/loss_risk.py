"""Predict the probability of a daily loss for each vehicle from its history."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from cabledger.functions.clock import DAY
from cabledger.operators.expenses import VEHICLE_DAY_KEY
from cabledger.operators.joins import join_aggregates
from cabledger.scratch import materialize

_CORRECTION_DAYS = 3


def predict_losses(
    daily_profit: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict loss `risk` for each row from `start_date` to `end_date`, inclusive.

    A logistic regression is trained on the days before `start_date`. Features use only the
    vehicle's earlier rows and are all zero if it has no history. Each day's predictions are then
    calibrated against the model's fleet-wide error over the preceding days.
    """
    features = _features()
    examples = materialize(
        daily_profit.filter(col("report_date") <= end_date).select(
            *VEHICLE_DAY_KEY,
            "is_unprofitable",
            col("is_unprofitable").cast("double").alias("label"),
            *(
                zeroifnull(value.cast("double")).alias(name)
                for name, value in features.items()
            ),
        )
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    training_df = examples.filter(col("report_date") < start_date)
    scoring_df = examples.filter(
        col("report_date") >= start_date - _CORRECTION_DAYS * DAY
    )

    n_examples, n_losses = training_df.agg(
        count("*"), count_if("is_unprofitable")
    ).first()
    if 0 < n_losses < n_examples:
        # Iteratively reweighted least squares needs a few passes; gradient methods need dozens.
        estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3)
        scored = (
            estimator.setPredictionCol("risk").fit(training_df).transform(scoring_df)
        )
    else:
        scored = scoring_df.withColumn("risk", lit((n_losses + 1) / (n_examples + 2)))
    return _calibrate_odds(scored).filter(col("report_date") >= start_date)


def _calibrate_odds(scored: DataFrame) -> DataFrame:
    """Scale each day's odds by the ratio of actual to predicted odds over the preceding days."""

    def fleet_odds(probability_col: str) -> Column:
        return (F.sum(probability_col) + 1) / (count("*") - F.sum(probability_col) + 1)

    factors = (
        scored.withColumn("age", explode(sequence(lit(1), lit(_CORRECTION_DAYS))))
        .groupBy(date_add("report_date", "age").alias("report_date"))
        .agg((fleet_odds("label") / fleet_odds("risk")).alias("factor"))
    )
    weight = expr("risk * ifnull(factor, 1)")
    return join_aggregates(scored, factors, ["report_date"], "left").select(
        *VEHICLE_DAY_KEY,
        "is_unprofitable",
        (weight / (weight + (1 - col("risk")))).alias("risk"),
    )


def _features() -> dict[str, Column]:
    epoch_day = unix_date("report_date")
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(epoch_day)
    weekday_window = Window.partitionBy("vehicle_id", weekday("report_date")).orderBy(
        epoch_day
    )
    quarter, week, yesterday = (
        vehicle_window.rangeBetween(-days, -1) for days in (91, 7, 1)
    )

    def loss_score(window: WindowSpec) -> Column:
        """Return the loss rate scaled from -1 (never) to 1 (always), shrunk towards 0 on few days."""
        n_losses = count_if("is_unprofitable").over(window)
        n_days = count("*").over(window)
        return (n_losses * 2 - n_days) / (n_days + 2)

    turnover = F.abs("earnings") + F.abs("total_cost")
    return {
        "quarter_leaning": loss_score(quarter),
        "week_leaning": loss_score(week),
        "yesterday_leaning": loss_score(yesterday),
        "weekday_leaning": loss_score(weekday_window.rangeBetween(-91, -1)),
        "quarter_return": avg(try_divide("profit", turnover.cast("double"))).over(
            quarter
        ),
        "week_return": avg(try_divide("profit", turnover.cast("double"))).over(week),
    }
