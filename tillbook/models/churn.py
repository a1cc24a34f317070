"""Customer churn model, trained on order history before a cutoff date."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    lit,
    log1p,
    signum,
    when,
)

from tillbook.features.orders import filter_dated_sales
from tillbook.functions.numbers import fraction, sum_amounts
from tillbook.operators.joins import cross_join_summaries
from tillbook.operators.ranking import add_running_total
from tillbook.session import checkpoint

HORIZON_DAYS = 180
HOLDOUT_MODULUS = 5
FEATURES = ("recency", "frequency", "monetary", "tenure_days")

# Just enough regularisation to keep the coefficients finite when classes are perfectly separable.
REGULARISATION = 1e-4
TOLERANCE = 1e-5


def churn_examples(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Build per-customer features as of the cutoff, labelled churned if no order follows it.

    The cutoff is `horizon_days` before the latest sale. Features exclude later orders to avoid
    target leakage.
    """
    sales = filter_dated_sales(orders)
    cutoff = sales.agg(date_sub(F.max("order_date"), horizon_days)).scalar()
    is_observed = col("order_date") <= col("cutoff")
    observed_date = when(is_observed, col("order_date"))
    return (
        sales.withColumn("cutoff", cutoff)
        .groupBy("customer_id")
        .agg(
            (F.min(datediff("cutoff", observed_date)) + 1).alias("recency"),
            count_if(is_observed).alias("frequency"),
            sum_amounts(when(is_observed, col("revenue"))).alias("monetary"),
            datediff(F.max(observed_date), F.min(observed_date)).alias("tenure_days"),
            bool_and(is_observed).alias("churned"),
        )
        .where(col("frequency") > 0)
        .withColumn("holdout", col("customer_id") % HOLDOUT_MODULUS == 0)
    )


def score_churn(examples: DataFrame) -> DataFrame:
    """Add `churn_probability` for every customer, using a model trained on non-holdout rows.

    If the training set lacks either class, every customer gets the smoothed base rate instead.
    """
    examples = checkpoint(examples)
    train_df = examples.where(~col("holdout"))
    num_examples, num_churned = train_df.agg(count("*"), count_if("churned")).first()
    if not 0 < num_churned < num_examples:
        return examples.withColumn(
            "churn_probability", lit((num_churned + 1) / (num_examples + 2))
        )

    features = _feature_columns()
    model = LogisticRegression(regParam=REGULARISATION, tol=TOLERANCE).fit(
        train_df.select(
            array_to_vector(array(*features)).alias("features"),
            col("churned").cast("double").alias("label"),
        )
    )
    # Score with a column expression, which uses codegen and avoids building feature vectors.
    terms = (
        feature * coef
        for feature, coef in zip(features, model.coefficients.toArray().tolist())
    )
    log_odds = sum(terms, lit(model.intercept))
    return examples.withColumn("churn_probability", 1 / (1 + exp(-log_odds)))


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: calibration, model AUC and a recency-only baseline AUC."""
    holdout = scores.where("holdout")
    label = col("churned").cast("double")
    probability = col("churn_probability")
    calibration = holdout.agg(
        count("*").alias("holdout_customers"),
        avg(label).alias("churned_share"),
        avg(probability).alias("mean_probability"),
        avg((probability - label) ** 2).alias("brier_score"),
    )
    return cross_join_summaries(
        calibration,
        area_under_roc(holdout, probability, "model_auc"),
        area_under_roc(holdout, col("recency"), "recency_auc"),
    )


def area_under_roc(df: DataFrame, score: Column, output_col: str) -> DataFrame:
    """Compute the exact ROC AUC of `score` against `churned`, counting tied pairs as half."""
    positives = col("churners")
    negatives = col("stayers")
    counts_by_score = df.groupBy(score.alias("score")).agg(
        count_if("churned").alias("churners"),
        count_if(~col("churned")).alias("stayers"),
    )
    concordant_pairs = F.sum(positives * (col("stayers_so_far") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    cumulative_df = add_running_total(
        counts_by_score, ["score"], "stayers", "stayers_so_far"
    )
    return cumulative_df.agg(fraction(concordant_pairs, total_pairs).alias(output_col))


def _feature_columns() -> list[Column]:
    """Return the long-tailed features with a signed log transform, plus raw recency."""
    log_features = [signum(name) * log1p(F.abs(name)) for name in FEATURES]
    return [*log_features, col("recency").cast("double")]
