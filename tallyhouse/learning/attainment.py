"""Predict sales target attainment using only data available at the start of the year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sales import REVIEW_YEAR, get_person_yearly_totals
from tallyhouse.schema.source import SALES_PERSON
from tallyhouse.session import materialise
from tallyhouse.sources.extracts import Extracts

# Lookback window, in years, for the recent performance features.
RECENT_YEARS = 4


def predict_kpi_attainment(
    spark: SparkSession, folder: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Return each salesperson's probability of reaching the year's target and the actual outcome.

    Uses a logistic regression trained on the outcomes of prior years.
    """
    source = Extracts(spark, folder)
    yearly_totals = get_person_yearly_totals(source).filter(
        F.col("calendar_year") <= year
    )
    features_df = _with_features(
        lookup(yearly_totals, source.current(SALES_PERSON), SALES_PERSON.key)
    )
    features_df = materialise(features_df.filter("total_kpi > 0"))
    train_df = features_df.filter(F.col("calendar_year") < year).withColumn(
        "label", F.expr("double(reached)")
    )
    test_df = features_df.filter(F.col("calendar_year") == year)
    probability = F.lit(0.5)
    if not train_df.isEmpty():
        test_df = (
            LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df).transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        SALES_PERSON.key, "total_kpi", "reached", probability.alias("probability")
    )


def _with_features(yearly_totals: DataFrame) -> DataFrame:
    """Build features per salesperson and year from the target, hire date and prior years only."""
    person_window = Window.partitionBy(SALES_PERSON.key).orderBy("calendar_year")
    history_window = person_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = person_window.rangeBetween(-RECENT_YEARS, -1)
    sales = F.col("total_sales").cast("double")
    target = F.expr("IF(total_kpi > 0, double(total_kpi), NULL)")
    prior_target_count = F.count(target).over(history_window)
    features = {
        "hit_rate": (F.count_if(sales >= target).over(history_window) + 1)
        / (prior_target_count + 2),
        "usual_attainment": F.sum(_clipped_log_ratio(sales, target)).over(
            history_window
        )
        / (prior_target_count + 2),
        "recent_sales_to_target": _clipped_log_ratio(
            F.avg(sales).over(recent_window), target
        ),
        "rise_in_target": _clipped_log_ratio(target, F.avg(target).over(recent_window)),
        "size_of_target": F.log(target),
        "is_first_target": prior_target_count == 0,
        "is_newly_hired": F.expr("year(hire_date) >= calendar_year"),
    }
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features.values()
    ]
    return yearly_totals.select(
        SALES_PERSON.key,
        "calendar_year",
        "total_kpi",
        F.expr("total_sales >= total_kpi AS reached"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    )


def _clipped_log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the log of a ratio, clipping the ratio to [0.1, 10] to limit outlier influence."""
    ratio = numerator / denominator
    return F.log(F.when(ratio < 0.1, 0.1).when(ratio > 10, 10.0).otherwise(ratio))
