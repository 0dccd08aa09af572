"""Logistic regression on dirty, mostly categorical features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

NUM_HASH_FEATURES = 2**13
L2_PENALTY = 5.0
MAX_ITERATIONS = 30

# Spark sums partitions in a nondeterministic order, so the last digits of a fit vary between runs.
_ROUNDING_DIGITS = 8


def fit_predict_probability(
    df: DataFrame, features: Sequence[str], label_expr: str, output_col: str
) -> DataFrame:
    """Train on rows where the SQL boolean ``label_expr`` is not null, then score all rows into ``output_col``.

    String and boolean features are hashed, so missing and unseen values need no vocabulary and the model size
    is fixed. The L2 penalty is constant, so it regularizes rare values and matters less as the data grows.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="_features", numFeatures=NUM_HASH_FEATURES
    )
    train_df = df.selectExpr(*features, f"double({label_expr}) AS _label").where(
        "_label IS NOT NULL"
    )
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(_label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(output_col, lit((num_positives + 1) / (num_examples + 2)))
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_chances",
        regParam=L2_PENALTY / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(hasher.transform(train_df))
    probability = F.round(vector_to_array(col("_chances"))[1], _ROUNDING_DIGITS)
    return model.transform(hasher.transform(df)).select(
        *df.columns, probability.alias(output_col)
    )
