"""Train an encoder on the stored passages, for clusters without a pretrained model."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickerloom.functions.encoders import LEARNED_WORDS_FILE, Encoder, LearntEncoder
from tickerloom.operators.semantics import (
    learn_word_vectors,
    request_agreement,
    title_recall,
)
from tickerloom.plans.reporting import summary
from tickerloom.plans.together import run_concurrently

log = logging.getLogger(__name__)


def learn_encoder(chunks: DataFrame, model_dir: str) -> LearntEncoder:
    """Train an encoder, save it to `model_dir`, and return the reloaded model.

    The directory must not already contain an encoder. It can then be used as the session's
    `spark.tickerloom.model`.
    """
    spark = chunks.sparkSession
    word_vectors = spark.createDataFrame(learn_word_vectors(chunks).as_table())
    word_vectors.coalesce(1).write.parquet(f"{model_dir}/{LEARNED_WORDS_FILE}")
    return LearntEncoder.read(spark, model_dir)


def compare_encoders(
    encoders: Sequence[Encoder],
    chunks: DataFrame,
    articles: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Log and return each encoder's `score` on two retrieval quality metrics."""
    metrics = {
        "title_recall": partial(title_recall, chunks, articles),
        "request_agreement": partial(request_agreement, chunks, requests),
    }

    def evaluate(
        encoder: Encoder, metric_name: str, metric_fn: Callable[[Encoder], DataFrame]
    ) -> tuple:
        query_count, score = metric_fn(encoder).first()
        log.info(
            "%s: %s is %s over %d queries",
            encoder.name,
            metric_name,
            score,
            query_count,
        )
        return encoder.name, metric_name, query_count, score

    tasks = [
        partial(evaluate, encoder, *item)
        for encoder in encoders
        for item in metrics.items()
    ]
    schema = "model_name string, measure string, queries bigint, score double"
    return summary(
        chunks.sparkSession, run_concurrently(chunks.sparkSession, tasks), schema
    )
