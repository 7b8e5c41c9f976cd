"""Train word vectors on the passage corpus and evaluate retrieval quality.

Uses latent semantic analysis (Deerwester et al., 1990): topics are the leading principal components
of the weighted document-term matrix, computed by randomised subspace iteration (Halko et al.,
2011). In each pass, every task multiplies its passages by a thin basis matrix, and Spark sums the
products by word. Only the basis is collected and broadcast, which takes at most 29 MB.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from tickerloom.functions.encoders import Encoder
from tickerloom.functions.matrices import to_matrix, to_vectors, normalize_rows
from tickerloom.functions.pieces import pieces
from tickerloom.functions.word_vectors import (
    TOPICS,
    Bags,
    Vocabulary,
    WordVectors,
    dense_blocks,
)
from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.nearest import rescore
from tickerloom.operators.search import as_probes, text_topk, vector_topk
from tickerloom.schemas import EMBEDDING_DIMENSION
from tickerloom.scratch import materialize, stage

# Only the most frequent words get topic vectors. The rest still contribute through feature hashing.
MAX_WORDS = 65_536

# Approximate number of titles used as evaluation queries. Each is searched against all passages.
MAX_EVAL_TITLES = 5_000

_PASSES = 5
_OVERSAMPLING = 16
_SUMS_SCHEMA = "word bigint, sums array<float>"


def learn_word_vectors(chunks: DataFrame, max_words: int = MAX_WORDS) -> WordVectors:
    """Train word vectors on deduplicated `chunk_text`, so repeated passages count only once."""
    texts = stage(chunks.select("chunk_text").dropna().distinct())
    num_texts = texts.count()
    vocabulary = _build_vocabulary(texts, num_texts, max_words)
    topics = np.zeros((len(vocabulary.words), TOPICS), np.float16)
    if not len(topics):
        return WordVectors(vocabulary, topics)
    product = np.random.default_rng(0).normal(
        size=(len(topics), TOPICS + _OVERSAMPLING)
    )
    for _ in range(_PASSES):
        basis = np.linalg.qr(product).Q.astype(np.float32)
        product = _multiply_by_covariance(texts, num_texts, vocabulary, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    # Scale each topic by its standard deviation so that co-occurring words get similar vectors.
    loadings = (basis @ eigenvectors * np.sqrt(eigenvalues.clip(0)))[:, ::-1][
        :, :TOPICS
    ]
    topics[:, : loadings.shape[1]] = loadings / (np.abs(loadings).max() or 1)
    return WordVectors(vocabulary, topics)


def _to_bags_of_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Bags]:
    return map(Bags.of, pieces(batch["chunk_text"] for batch in batches))


def _build_vocabulary(texts: DataFrame, num_texts: int, max_words: int) -> Vocabulary:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                pa.table({"word": bags.words, "texts": np.bincount(bags.columns)})
                for bags in _to_bags_of_words([batch])
            ]
            by_word = pa.concat_tables(counts).group_by("word", use_threads=False)
            totals = by_word.aggregate([("texts", "sum")]).rename_columns(
                {"texts_sum": "texts"}
            )
            yield from totals.to_batches()

    top_words = (
        texts.mapInArrow(count_doc_frequencies, "word string, texts bigint")
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"))
        .orderBy(desc("texts"), "word")
        .limit(max_words)
        .toArrow()
    )
    idf = np.log((num_texts + 1) / top_words["texts"].to_numpy())
    return Vocabulary(top_words["word"].combine_chunks(), idf)


def _multiply_by_covariance(
    texts: DataFrame, num_texts: int, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    """Multiply the word covariance matrix by `basis` in one pass, without building the matrix."""
    get_broadcast = broadcast_per_worker(texts.sparkSession, (vocabulary, basis))
    shape = len(basis), basis.shape[1] + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return partial sums per word: its total weight, followed by its row of the product."""
        (local_vocabulary, local_basis), totals = get_broadcast(), np.zeros(shape)
        for bags in _to_bags_of_words(batches):
            for _, word_ids, weights in dense_blocks(
                bags.rows, *local_vocabulary.weigh(bags)
            ):
                block = normalize_rows(weights).astype(np.float32)
                totals[word_ids, 0] += block.sum(axis=0)
                totals[word_ids, 1:] += block.T @ (block @ local_basis[word_ids])
        return totals

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in filter(len, batches):
            np.add.at(
                totals, batch["word"].to_numpy(), to_matrix(batch["sums"]).astype(float)
            )
        return totals

    def to_batches(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(ids := np.flatnonzero(totals[:, 0])):
            yield pa.record_batch(
                {"word": ids, "sums": to_vectors(totals[ids].astype("f4"))}
            )

    totals = merge_sums(
        texts.mapInArrow(
            lambda batches: to_batches(sum_products(batches)), _SUMS_SCHEMA
        )
        .repartition("word")
        .mapInArrow(lambda batches: to_batches(merge_sums(batches)), _SUMS_SCHEMA)
        .toArrow()
        .to_batches()
    )
    mean = totals[:, 0] / num_texts
    return totals[:, 1:] / num_texts - np.outer(mean, mean @ basis)


def title_recall(
    chunks: DataFrame, articles: DataFrame, encoder: Encoder, k: int = 5
) -> DataFrame:
    """Compute recall@k using the titles of articles that have chunks as queries.

    Returns one row with the number of `queries` and `score`, the fraction that retrieve their own
    article. Titles are not used to train any encoder.
    """
    titled = articles.filter("title != ''").selectExpr(
        "id AS article_id", "title AS query_text"
    )
    titles = stage(
        titled.join(chunks.select("article_id").distinct(), "article_id", "left_semi")
    )
    queries = titles.withColumns(
        {"query_id": xxhash64("article_id"), "ticker": lit("")}
    )
    queries = queries.filter(pmod("query_id", max(titles.count(), 1)) < MAX_EVAL_TITLES)
    hits = (
        text_topk(chunks, queries, encoder, k).groupBy("query_id", "article_id").count()
    )
    results = queries.join(hits, ["query_id", "article_id"], "left")
    return results.selectExpr(
        "count(*) AS queries", "avg(int(count IS NOT NULL)) AS score"
    )


def request_agreement(
    chunks: DataFrame, requests: DataFrame, encoder: Encoder, k: int = 5
) -> DataFrame:
    """Evaluate text search on the requests, using the stored vectors as ground truth.

    Returns one row. `score` is the total cosine similarity between the hits' stored vectors and
    the request vectors, as a fraction of the best achievable total.
    """
    hits = text_topk(chunks, requests, encoder, k).selectExpr(
        "query_id AS probe_id", "chunk_id"
    )
    hits = materialize(hits)
    vectors = semi_join_keys(
        chunks.selectExpr("id AS chunk_id", "embedding"), hits.select("chunk_id")
    )
    rescored = rescore(hits, as_probes(requests, EMBEDDING_DIMENSION), vectors, k)
    ideal_hits = vector_topk(chunks, requests, k)
    ideal_scores = ideal_hits.selectExpr(
        "query_id AS probe_id", "rank", "similarity AS best"
    )
    return rescored.join(ideal_scores, ["probe_id", "rank"]).selectExpr(
        "count(DISTINCT probe_id) AS queries",
        "try_divide(sum(similarity), sum(best)) AS score",
    )
