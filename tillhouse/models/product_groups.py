"""Classify articles into product groups from their text, to impute missing groups and detect mislabelled articles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    substring,
)

from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint

# Products whose code ends in one of these are excluded from training. Colour variants share the same text, so the
# split must be by product to avoid data leakage.
HOLDOUT_ID_SUFFIXES = ("0", "1")
_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.3


def extract_text_features(articles: DataFrame) -> DataFrame:
    """Replace the name and description with `features`, a binary vector of their hashed unigrams and bigrams."""
    text = lower(concat_ws(" ", "prod_name", "detail_desc"))
    with_words = articles.withColumn(
        "words", regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(with_words)
    with_terms = with_bigrams.withColumn("terms", concat("words", "pairs"))
    hashed = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    ).transform(with_terms)
    return hashed.drop("prod_name", "detail_desc", "words", "pairs", "terms")


def predict_groups(articles: DataFrame) -> DataFrame:
    """Return each article's `predicted_group`, along with its recorded group and `held_out` flag.

    Complement naive Bayes (Rennie et al., 2003) estimates each class from the text of all other classes. This gives
    small classes enough data and stops boilerplate care instructions from outweighing the discriminative terms.
    """
    has_label = isnotnull("product_group_name")
    is_holdout = has_label & coalesce(
        substring("product_code", -1, 1).isin(*HOLDOUT_ID_SUFFIXES), lit(False)
    )
    documents = articles.select(
        "article_id",
        "product_group_name",
        is_holdout.alias("held_out"),
        "prod_name",
        "detail_desc",
    )
    examples = checkpoint(extract_text_features(documents))
    training = examples.filter(has_label & ~col("held_out"))
    if training.isEmpty():
        predictions = examples.withColumn("predicted_group", lit(None).cast("string"))
    else:
        indexer = StringIndexer(inputCol="product_group_name", outputCol="label")
        estimator = NaiveBayes(modelType="complement", smoothing=_SMOOTHING)
        indexer_model, classifier = (
            Pipeline(stages=[indexer, estimator]).fit(training).stages
        )
        decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_group",
            labels=indexer_model.labelsArray[0],
        )
        predictions = decoder.transform(classifier.transform(examples))
    return predictions.select(
        "article_id", "product_group_name", "held_out", "predicted_group"
    )


def classify_product_group(spark: SparkSession, folder: str) -> DataFrame:
    """Predict product groups from article names and descriptions, with a holdout set for measuring accuracy."""
    return predict_groups(open_model(spark, folder).articles)
