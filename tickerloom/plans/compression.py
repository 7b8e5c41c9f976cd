"""Quantize chunk embeddings and measure the effect on search recall."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.functions.vectors import has_direction
from tickerloom.operators.approx_search import SHORTLIST_PER_HIT
from tickerloom.operators.quantization import Quantizer, train_quantizer
from tickerloom.operators.search import vector_topk
from tickerloom.plans.indexing import DECODER
from tickerloom.schemas import TableSpec
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)

CHUNK_CODES = TableSpec("chunk_codes", {"chunk_id": "string", "code": "binary"})
CODE_DECODER = DECODER.named("chunk_code_decoder")
SHORTLIST_RECALL = TableSpec(
    "chunk_code_recall",
    {"shortlist": "int", "hits": "int", "queries": "bigint", "recall": "double"},
)


def write_codes(store: Store, chunks: DataFrame) -> None:
    """Write a codebook and the quantized code of every chunk with a nonzero embedding."""
    quantizer = train_quantizer(chunks)
    codebook = store.table(CODE_DECODER)
    codebook.overwrite(store.spark.createDataFrame(quantizer.as_table()).coalesce(1))
    columns = {"chunk_id": col("id"), "code": quantizer.encode("embedding")}
    codes = chunks.filter(has_direction("embedding")).withColumns(columns)
    store.table(CHUNK_CODES).overwrite(codes, {"decoder": codebook.version})


def decode_vectors(store: Store) -> DataFrame:
    """Return the stored codes with their reconstructed vectors in `restored`."""
    codes = store.table(CHUNK_CODES)
    codebook = store.table(CODE_DECODER)
    if codes.notes().get("decoder") != codebook.version:
        raise FileNotFoundError(
            f"{store.root} holds no codes of its decoder; write them again"
        )
    quantizer = Quantizer.from_table(codebook.read().toArrow())
    return codes.read().withColumn("restored", quantizer.decode("code"))


def report_recall(
    store: Store, chunks: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Write and log the recall of quantized shortlists against the exact top `k`.

    Ticker filters are ignored, since they only make retrieval easier.
    """
    unfiltered_queries = queries.withColumn("ticker", lit(""))
    shortlist_size = SHORTLIST_PER_HIT * k
    decoded = decode_vectors(store).selectExpr(
        "chunk_id AS id", "'' AS ticker", "'' AS article_id", "restored AS embedding"
    )
    shortlists = vector_topk(decoded, unfiltered_queries, shortlist_size).selectExpr(
        "query_id", "chunk_id", "1 AS held"
    )
    exact_topk = vector_topk(
        chunks.filter(has_direction("embedding")), unfiltered_queries, k
    )
    report = store.table(SHORTLIST_RECALL).overwrite(
        exact_topk.join(shortlists, ["query_id", "chunk_id"], "left").selectExpr(
            f"{shortlist_size} AS shortlist",
            f"{k} AS hits",
            "count(DISTINCT query_id) AS queries",
            "avg(coalesce(held, 0)) AS recall",
        )
    )
    log.info(
        "shortlists of %d for the best %d of %d queries: recall %s", *report.first()
    )
    return report
