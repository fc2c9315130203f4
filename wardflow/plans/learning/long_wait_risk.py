"""Predict the risk that over 10% of a provider's admissions wait more than 12 hours next month."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.periods import month_number
from wardflow.plans.model.monthly import read_provider_months
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

RISK_MODEL = "long_wait_risk_model"

TEST_MONTHS = 12
# "pressure" is the log ratio of a month's long-wait rate to the 10% threshold.
FEATURES = (
    "last_pressure",
    "quarter_pressure",
    "year_pressure",
    "last_label",
    "season_sin",
    "season_cos",
)

# If the training data has fewer than two classes, use last month's pressure as the log-odds.
_FALLBACK_WEIGHTS = [float(name == "last_pressure") for name in FEATURES]


def with_risk_features(monthly_df: DataFrame) -> DataFrame:
    """Build the ``actual`` label and lagged features. ``is_case`` requires a label for this month and the previous."""
    provider_window = Window.partitionBy("org_code").orderBy("month")
    last_month, last_quarter, last_year = (
        provider_window.rangeBetween(-span, -1) for span in (1, 3, 12)
    )
    labelled_df = monthly_df.withColumn("month", month_number()).selectExpr(
        "*",
        "if(admissions > 0, 10 * waited_12plus_hrs > admissions, NULL) AS actual",
        "if(admissions > 0, ln(least(greatest(10 * waited_12plus_hrs / admissions, 0.1d), 10d)), NULL) AS pressure",
    )
    return labelled_df.select(
        "org_code",
        "period_date",
        "month",
        "actual",
        F.max("actual").over(last_month).alias("previous"),
        F.avg("pressure").over(last_month).alias("last_pressure"),
        F.avg("pressure").over(last_quarter).alias("quarter_pressure"),
        F.avg("pressure").over(last_year).alias("year_pressure"),
    ).selectExpr(
        "*",
        "double(previous) AS last_label",
        "sin(pi() * (month % 12) / 6) AS season_sin",
        "cos(pi() * (month % 12) / 6) AS season_cos",
        "actual IS NOT NULL AND previous IS NOT NULL AS is_case",
    )


def fit_risk_model(samples_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``FEATURES`` and return its ``intercept`` and ``weights`` as a single row."""
    intercept, weights = 0.0, _FALLBACK_WEIGHTS
    if samples_df.selectExpr("min(actual) < max(actual)").first()[0]:
        features = array_to_vector(F.array(*FEATURES)).alias("features")
        training_df = samples_df.select(F.expr("double(actual) AS label"), features)
        model = LogisticRegression(regParam=1e-5, tol=1e-4).fit(training_df)
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    single_row_df = samples_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        F.lit(intercept).alias("intercept"), F.lit(weights).alias("weights")
    )


def score(samples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict each sample's ``probability`` of long waits using a fitted or stored model."""
    intercept, weights = model_df.first()
    log_odds = sum(
        (weight * F.col(name) for name, weight in zip(FEATURES, weights, strict=True)),
        F.lit(intercept),
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return samples_df.select(
        "org_code",
        "period_date",
        "actual",
        "previous",
        probability.alias("probability"),
    )


def predict_long_wait_risk(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    stored_model: bool = False
) -> DataFrame:
    """Predict, for each of the last twelve months, which providers have over 10% of admissions wait over 12 hours.

    The model is trained on the earlier months and saved. With ``stored_model``, the saved model is reused instead.
    """
    monthly_df = read_provider_months(
        spark, data_dir, warehouse, "admissions", "waited_12plus_hrs"
    )
    features_df = materialize(with_risk_features(monthly_df))
    is_test_month = (
        F.col("month") > F.lit(features_df.agg(F.max("month")).first()[0]) - TEST_MONTHS
    )
    samples_df = features_df.where("is_case")
    warehouse = warehouse or Warehouse.scratch(spark)
    if not stored_model:
        warehouse.replace(RISK_MODEL, fit_risk_model(samples_df.where(~is_test_month)))
    return score(samples_df.where(is_test_month), warehouse.read(RISK_MODEL))
