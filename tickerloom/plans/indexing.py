"""Maintain the approximate search index and migrate the chunk table to another encoder."""

import hashlib
import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace as altered
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tickerloom.functions.encoders import Encoder
from tickerloom.functions.matrices import to_matrix, to_vectors
from tickerloom.functions.vectors import has_direction
from tickerloom.operators.approx_search import Compression, VectorIndex
from tickerloom.operators.cells import (
    Cells,
    Clustering,
    Router,
    assign_cells,
    train_cells,
)
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.merge import replace, with_audit_timestamp
from tickerloom.operators.passages import with_stored_embedding
from tickerloom.operators.quantization import Quantizer, train_quantizer
from tickerloom.plans.together import run_concurrently
from tickerloom.schemas import (
    CHUNKS,
    RUN_CHUNKS,
    TableConstraints,
    TableSpec,
    partition_by_hash,
)
from tickerloom.scratch import materialize
from tickerloom.sources.inputs import repartition_small_scan
from tickerloom.sources.store import Store, Table

log = logging.getLogger(__name__)

CELL_CENTRES = TableSpec(
    "vector_cell_centres",
    {"cell": "int", "members": "bigint", "centre": "array<double>"},
    TableConstraints(key=("cell",)),
)

# `content` is a hash of the chunk. `is_new` marks members added after the centroids were trained.
_ASSIGNMENT_COLUMNS = {
    "content": "bigint",
    "is_new": "boolean",
    "cell": "int",
    "similarity": "double",
}
CELL_MEMBERS = TableSpec(
    "vector_cell_members",
    {**RUN_CHUNKS.columns, **_ASSIGNMENT_COLUMNS},
    TableConstraints(key=("chunk_id",)),
    partitioning=partition_by_hash("cell"),
    sort_by=("cell", "ticker"),
)

# The member table of a compressed index, and the codebook used to decode it.
_METADATA_COLUMNS = dict.fromkeys(
    ["chunk_id", "article_id", "ticker", "model_name"], "string"
)
CODED_MEMBERS = altered(
    CELL_MEMBERS, columns={**_METADATA_COLUMNS, "code": "binary", **_ASSIGNMENT_COLUMNS}
)
DECODER = TableSpec("vector_decoder", {"part": "int", "centroids": "array<float>"})

# Lookup tables that let updates and searches avoid scanning the member table. Each records the
# member table version it was derived from and is recomputed when stale.
CELL_SIZES = TableSpec("vector_cell_sizes", {"cell": "int", "members": "bigint"})
CHUNK_CELLS = TableSpec(
    "vector_chunk_cells",
    {"id": "string", "cell": "int", "content": "bigint"},
    TableConstraints(key=("id",)),
    partitioning=CHUNKS.partitioning,
    sort_by=("id",),
)

FILES_PER_STEP = 10_000


def build_vector_index(
    store: Store, chunks: DataFrame, compress: bool = False
) -> VectorIndex:
    """Cluster the store's current chunks into cells and write their centroids and members.

    A cell's members are colocated, so a search skips the row groups that it does not probe.
    With `compress`, members store a 96-byte quantized code instead of their vector and text.
    """
    spark = store.spark
    version = store.table(CHUNKS).version
    clustering, quantizer = run_concurrently(
        spark,
        [
            partial(train_cells, chunks),
            lambda: train_quantizer(chunks) if compress else None,
        ],
    )
    cells = clustering.cells
    members = _build_members(_to_index_entries(chunks), clustering, quantizer, False)
    columns = [np.arange(len(cells.sizes)), cells.sizes, to_vectors(cells.centres)]
    centroids = spark.createDataFrame(
        pa.table(columns, names=list(CELL_CENTRES.columns))
    )
    writes = [
        (CODED_MEMBERS if compress else CELL_MEMBERS, members),
        (CELL_CENTRES, centroids),
    ]
    if quantizer:
        writes.append(
            (DECODER, spark.createDataFrame(quantizer.as_table()).coalesce(1))
        )
    build_info = {"build": uuid.uuid4().hex, "breadth": clustering.router.breadth}
    metadata = build_info | {
        "chunks": version,
        "is_coded": compress,
        "is_updated": False,
    }
    tasks = [partial(store.table(spec).overwrite, df, metadata) for spec, df in writes]
    return VectorIndex(
        cells, run_concurrently(spark, tasks)[0], _load_compression(store)
    )


def index_lag(store: Store) -> int | None:
    """Return the number of unindexed chunk table commits, or None if no complete index exists."""
    metadata = store.table(CELL_MEMBERS).notes()
    required_specs = (
        [CELL_CENTRES, DECODER] if metadata.get("is_coded") else [CELL_CENTRES]
    )
    build_ids = {store.table(spec).notes().get("build") for spec in required_specs}
    if "chunks" not in metadata or build_ids != {metadata["build"]}:
        return None
    return store.table(CHUNKS).version - metadata["chunks"]


def open_vector_index(store: Store) -> VectorIndex:
    """Load the store's index, logging a warning if it lags behind the chunk table."""
    lag = index_lag(store)
    if lag is None:
        raise FileNotFoundError(
            f"{store.root} holds no finished vector index; build it first"
        )
    if lag:
        log.warning(
            "the vector index of %s lags %d writes behind its chunks", store.root, lag
        )
    return VectorIndex(
        _read_cells(store), _member_table(store).read(), _load_compression(store)
    )


def update_vector_index(store: Store, written_ids: DataFrame | None = None) -> None:
    """Sync the store's index, if any, with the chunk table without retraining the centroids.

    `written_ids` lists the `id`s of the last write. If the index has missed only that write,
    vectors are read only from the buckets of those ids. New members are appended, and a cell's
    bucket is rewritten only if one of its members was updated or deleted.
    """
    chunks = store.table(CHUNKS)
    members = _member_table(store)
    lag = index_lag(store)
    if not lag:
        return
    cells = _read_cells(store)
    compression = _load_compression(store)
    version = chunks.version
    if not cells.used:
        build_vector_index(store, chunks.read(), compression is not None)
        return
    cell_lookup = _ensure_chunk_cell_table(store)
    can_prune = written_ids is not None and lag == 1
    stored, indexed = (
        _read_rows_by_key(t, written_ids) if can_prune else t.read()
        for t in (chunks, cell_lookup)
    )
    source_entries = _to_index_entries(stored)
    joined = source_entries.selectExpr("chunk_id AS id", "content AS wanted").join(
        indexed, "id", "full"
    )
    changed = materialize(
        joined.filter("NOT wanted <=> content").selectExpr("id", "cell")
    )
    stale_members = changed.filter("cell IS NOT NULL").withColumn("chunk_id", col("id"))

    # The centroids were not trained on the new vectors, so assign them with a wider search.
    clustering = Clustering(
        cells, Router(cells.centres, 2 * members.notes()["breadth"])
    )
    entries = semi_join_keys(source_entries, changed.selectExpr("id AS chunk_id"))
    new_members = materialize(
        _build_members(entries, clustering, compression and compression.quantizer, True)
    )
    members.revise(
        stale_members.select("cell"),
        partial(replace, doomed=stale_members.select("chunk_id"), rows=new_members),
        {"chunks": version, "is_updated": True},
    )

    metadata = {"members": members.version}
    stale_ids = stale_members.select("id")
    update_lookup = partial(
        replace, doomed=stale_ids, rows=new_members.withColumnRenamed("chunk_id", "id")
    )
    previous_sizes = pa.table(
        {"cell": np.arange(len(cells.sizes)), "members": cells.sizes}
    )
    size_deltas = new_members.selectExpr("cell", "1").union(
        stale_members.selectExpr("cell", "-1")
    )
    counts = store.spark.createDataFrame(previous_sizes).union(size_deltas)
    sizes = counts.groupBy("cell").agg(F.sum("members").alias("members"))
    run_concurrently(
        store.spark,
        [
            partial(cell_lookup.revise, stale_ids, update_lookup, metadata),
            partial(store.table(CELL_SIZES).overwrite, sizes, metadata),
        ],
    )


def _to_index_entries(chunks: DataFrame) -> DataFrame:
    entries = chunks.filter(has_direction("embedding")).withColumnRenamed(
        "id", "chunk_id"
    )
    return entries.select(
        *RUN_CHUNKS.columns, xxhash64(*RUN_CHUNKS.columns).alias("content")
    )


def _build_members(
    entries: DataFrame,
    clustering: Clustering,
    quantizer: Quantizer | None,
    is_new: bool,
) -> DataFrame:
    assigned = assign_cells(entries, clustering).withColumn("is_new", lit(is_new))
    return (
        assigned.withColumn("code", quantizer.encode("embedding"))
        if quantizer
        else assigned
    )


def _member_table(store: Store) -> Table:
    uncompressed = store.table(CELL_MEMBERS)
    return (
        store.table(CODED_MEMBERS)
        if uncompressed.notes().get("is_coded")
        else uncompressed
    )


def _load_compression(store: Store) -> Compression | None:
    if not store.table(CELL_MEMBERS).notes().get("is_coded"):
        return None

    def fetch_entries(ids: DataFrame) -> DataFrame:
        return _to_index_entries(
            _read_rows_by_key(store.table(CHUNKS), ids.selectExpr("chunk_id AS id"))
        )

    return Compression(
        Quantizer.from_table(store.table(DECODER).read().toArrow()), fetch_entries
    )


def _read_rows_by_key(table: Table, keys: DataFrame) -> DataFrame:
    return semi_join_keys(table.read_around(keys), keys)


def _ensure_chunk_cell_table(store: Store) -> Table:
    """Return the chunk-to-cell lookup table, rebuilding it if missing or stale. Reads no vectors."""
    cell_lookup = store.table(CHUNK_CELLS)
    members = _member_table(store)
    if cell_lookup.notes().get("members") != members.version:
        rows = members.read().withColumnRenamed("chunk_id", "id")
        cell_lookup.overwrite(rows, {"members": members.version})
    return cell_lookup


def _read_cells(store: Store) -> Cells:
    """Load the trained centroids and the current cell sizes."""
    members = _member_table(store)
    sizes_table = store.table(CELL_SIZES)
    centroids = counts = store.table(CELL_CENTRES).read().toArrow().sort_by("cell")
    if sizes_table.notes().get("members") == members.version:
        counts = sizes_table.read().toArrow()
    elif members.notes().get("is_updated", True):
        counts = (
            members.read().groupBy("cell").agg(count("*").alias("members")).toArrow()
        )
    sizes = np.zeros(centroids.num_rows, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["members"].to_numpy()
    return Cells(
        to_matrix(centroids["centre"]) if centroids.num_rows else np.empty((0, 0)),
        sizes,
    )


def reembed_chunks(
    target: Store,
    files: Sequence[str],
    encoder: Encoder,
    now: datetime,
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Re-embed the passages in a chunk table's Parquet `files` into another store's chunk table.

    Each batch of files is appended and checkpointed in the same commit. After a failure, the job
    resumes at the next batch without re-reading or re-embedding completed files.
    """
    files = sorted(files)
    table = target.table(CHUNKS)
    job_id = hashlib.sha256("\n".join([encoder.name, *files]).encode()).hexdigest()
    if table.exists() and table.notes().get("reembedding") != job_id:
        raise FileExistsError(
            f"{table.location} comes from other files or another encoder"
        )
    for start in range(table.notes().get("files_done", 0), len(files), files_per_step):
        batch_files = files[start : start + files_per_step]
        chunks = repartition_small_scan(
            target.spark.read.schema(CHUNKS.ddl).parquet(*batch_files)
        )
        embedded = with_audit_timestamp(
            with_stored_embedding(chunks, "chunk_text", encoder), CHUNKS, now
        )
        table.append(
            embedded, {"reembedding": job_id, "files_done": start + len(batch_files)}
        )
    return table.read()
