"""Customer lapse (churn) prediction, trained on outcomes observed after a historical cutoff."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.lines import sum_amounts
from tillroll.functions.numbers import signed_log
from tillroll.models.labels import data_split
from tillroll.workspace import checkpoint_with_metrics


def lapse_examples(lines: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Return each customer's RFM features as of ``horizon_days`` before the latest purchase, and a ``lapsed`` label."""
    daily_spend, metrics = checkpoint_with_metrics(
        rfm.filter_dated_purchases(lines)
        .groupBy("customer_id", F.unix_date("invoice_date").alias("day"))
        .agg(F.sum("amount").alias("amount")),
        day=F.max("day"),
    )
    cutoff = F.lit(metrics["day"]).cast("int") - horizon_days
    in_history = F.col("day") <= cutoff
    return (
        daily_spend.groupBy("customer_id")
        .agg(
            (cutoff - F.max(F.when(in_history, F.col("day")))).alias(
                "days_since_last_purchase"
            ),
            F.count_if(in_history).alias("number_of_orders"),
            sum_amounts(F.when(in_history, F.col("amount"))).alias("total_spent"),
            F.bool_and(in_history).alias("lapsed"),
        )
        .filter("number_of_orders > 0")
        .withColumn("data_split", data_split("customer_id"))
    )


def predict_lapse(examples: DataFrame) -> DataFrame:
    """Add a ``lapse_probability`` from a logistic regression fitted on the RFM features of the training rows."""
    recency, frequency, monetary = (signed_log(name) for name in rfm.MEASURE_COLUMNS)
    # Long inactivity is a stronger signal for frequent buyers than for occasional ones, hence the interaction terms.
    features = [recency, frequency, monetary, recency * recency, recency * frequency]
    is_train = F.col("data_split") == "train"
    df, metrics = checkpoint_with_metrics(
        examples, rate=F.avg(F.when(is_train, F.col("lapsed").cast("double")))
    )
    if metrics["rate"] in (None, 0, 1):
        return df.withColumn("lapse_probability", F.lit(metrics["rate"]).cast("double"))

    train_df = df.filter(is_train).select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4).fit(train_df)
    log_odds = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return df.withColumn("lapse_probability", 1 / (1 + F.exp(-log_odds)))
