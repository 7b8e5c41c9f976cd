"""A sentiment classifier trained on provider-labelled articles."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from tickerloom.functions.text import null_to_empty

LABELS = ("negative", "neutral", "positive")

# Terms are hashed into this many features, so the model size is fixed.
HASHED_FEATURES = 1 << 18


@dataclass(frozen=True)
class Accuracy:
    """Evaluation metrics on labelled articles. `baseline` is the majority-class accuracy."""

    articles: int
    accuracy: float | None
    baseline: float | None


def is_labelled() -> Column:
    """Return whether `sentiment` is one of `LABELS`. False for null."""
    return null_to_empty("sentiment").isin(*LABELS)


def _with_terms(articles: DataFrame) -> DataFrame:
    """Tokenise the title and description into a `terms` column.

    Title tokens are prefixed to keep them separate, since titles are stronger sentiment signals.
    The reasoning and payload are excluded because they would leak the label.
    """

    def tokenize(column: str) -> Column:
        tokens = regexp_extract_all(lower(null_to_empty(column)), lit(r"\p{L}+"), 0)
        return array_distinct(tokens)

    title_tokens = transform(
        tokenize("title"), lambda token: concat(lit("title:"), token)
    )
    return articles.withColumn("terms", concat(title_tokens, tokenize("description")))


def train_sentiment(articles: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes pipeline on the labelled articles, or return None if there are none."""
    labelled = articles.filter(is_labelled())
    counts = dict(labelled.groupBy("sentiment").count().collect())
    if not counts:
        return None
    # Balance the classes; otherwise smoothing over so many features favours the majority class.
    mean_count = sum(counts.values()) / len(counts)
    label = col("sentiment")
    weight = coalesce(
        *(when(label == name, mean_count / n) for name, n in counts.items())
    )
    stages = [
        StringIndexer(
            inputCol="sentiment",
            outputCol="label",
            stringOrderType="alphabetAsc",
            handleInvalid="skip",
        ),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES),
        NaiveBayes(weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(
        _with_terms(labelled).withColumn("weight", weight)
    )


def predict_sentiment(model: PipelineModel | None, articles: DataFrame) -> DataFrame:
    """Add the `predicted` label and its probability, `confidence`.

    Defaults to neutral if `model` is None.
    """
    if model is None:
        return articles.withColumns(
            {"predicted": lit("neutral"), "confidence": lit(1 / len(LABELS))}
        )
    indexer, vectorizer, classifier = model.stages
    scored = classifier.transform(vectorizer.transform(_with_terms(articles)))
    return scored.select(
        *articles.columns,
        get(lit(list(indexer.labels)), col("prediction").cast("int")).alias(
            "predicted"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def measure_accuracy(predictions: DataFrame) -> Accuracy:
    """Evaluate predictions against the provider's labels, ignoring unlabelled articles."""
    label_counts = (
        predictions.filter(is_labelled())
        .groupBy("sentiment")
        .agg(
            count("*").alias("articles"),
            expr("count_if(predicted = sentiment) AS correct"),
        )
        .collect()
    )
    total = sum(row.articles for row in label_counts)
    if not total:
        return Accuracy(0, None, None)
    correct = sum(row.correct for row in label_counts)
    return Accuracy(
        total, correct / total, max(row.articles for row in label_counts) / total
    )
