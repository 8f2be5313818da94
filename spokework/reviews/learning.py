"""Review category and sentiment models, trained on staff labels and star ratings.

Both use hashed n-gram features, so there is no vocabulary to build and the model size is
independent of the corpus size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.arrays import let
from spokework.functions.text import english_words, japanese_ngrams
from spokework.operators.lookup import compute_per_distinct_value
from spokework.plans.sizing import checkpoint_counted, rebalance_small_input
from spokework.reviews.topics import CATEGORIES, OTHER_CATEGORY

_LABELS = [OTHER_CATEGORY, *CATEGORIES]
_NUM_FEATURES = 1 << 14
_EXAMPLES_PER_TASK = 10_000
_TRAINING_PARAMS = {
    "regParam": 1e-3,
    "maxIter": 20,
    "standardization": False,
    "weightCol": "weight",
}


def category_label() -> Column:
    """Encode ``staff_category`` as a label index; null for null text or an unknown category."""
    position = F.array_position(F.lit(_LABELS), F.col("staff_category"))
    return F.when(F.col("review_text").isNotNull() & (position > 0), position - 1.0)


def sentiment_label() -> Column:
    """Scale the star rating to [-1, 1]; null for null text or an invalid rating."""
    rating = F.col("rating")
    return F.when(
        F.col("review_text").isNotNull() & rating.between(1, 5), (rating - 3) / 2
    )


def fit_categories(reviews: DataFrame) -> PipelineModel:
    """Train a classifier on staff-labelled reviews. If there are none, it predicts "other"."""
    return _fit(
        reviews,
        category_label(),
        LogisticRegression(family="multinomial", **_TRAINING_PARAMS),
    )


def fit_sentiment(reviews: DataFrame) -> PipelineModel:
    """Train a regressor on reviews with a valid rating. If there are none, it predicts 0."""
    return _fit(
        reviews,
        sentiment_label(),
        LinearRegression(solver="l-bfgs", **_TRAINING_PARAMS),
    )


def predict_categories(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``category``, which is null for null text."""
    return _predict(
        reviews, model, "category", F.lit(_LABELS)[F.col("prediction").cast("int")]
    )


def predict_sentiment(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``sentiment_score``, clamped to [-1, 1] and null for null text."""
    score = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("prediction")))
    return _predict(reviews, model, "sentiment_score", score)


def _fit(
    reviews: DataFrame, label: Column, estimator: LogisticRegression | LinearRegression
) -> PipelineModel:
    labelled = reviews.select("review_text", label.alias("label")).dropna()
    # Deduplicate and weight by sqrt(count) so that a mass-posted text cannot dominate training.
    examples = labelled.groupBy("review_text", "label").agg(
        F.sqrt(F.count("*")).alias("weight")
    )
    features = _with_features(rebalance_small_input(examples)).select(
        "features", "label", "weight"
    )
    training_df, num_examples = checkpoint_counted(features)
    stage = (
        estimator
        if num_examples
        else SQLTransformer(statement="SELECT *, 0D prediction FROM __THIS__")
    )
    return Pipeline(stages=[stage]).fit(
        training_df.coalesce(1 + num_examples // _EXAMPLES_PER_TASK)
    )


def _predict(
    reviews: DataFrame, model: PipelineModel, output_column: str, output_expr: Column
) -> DataFrame:
    def predict_texts(texts: DataFrame) -> DataFrame:
        prediction = F.when(F.col("review_text").isNotNull(), output_expr)
        return model.transform(_with_features(rebalance_small_input(texts))).select(
            "text_id", prediction.alias(output_column)
        )

    return compute_per_distinct_value(
        reviews, ["review_text"], "text_id", predict_texts
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat_ws(" ", F.get(words, i - 1), word)
        )
        return F.concat(words, bigrams)

    # Word bigrams and character trigrams capture a negation together with the word it negates.
    text = F.coalesce("review_text", F.lit(""))
    english_ngrams = let(english_words(text), append_bigrams)
    ngrams = F.concat(
        english_ngrams, japanese_ngrams(text, 2), japanese_ngrams(text, 3)
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="present", numFeatures=_NUM_FEATURES, binary=True
    )
    hashed = hashing_tf.transform(reviews.withColumn("grams", ngrams))
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)
