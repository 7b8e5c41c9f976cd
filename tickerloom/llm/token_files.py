"""Read and write token ids as Simple-8b encoded binary files.

A folder contains `part-*.s8b` files and a Parquet `manifest`. Each file is a sequence of segments.
A segment has a header (`MAGIC` and the array lengths) followed by seven arrays of little-endian
64-bit words: the document ids, their null mask, their token offsets, and the four arrays of
`PackedIds`. The manifest lists each segment's `file`, `offset`, `n_bytes` and global token offset
`start`. It is written last and readers rely on it alone, so they never see orphaned files from
failed tasks.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.llm.batches import lengths_to_offsets, pieces
from tickerloom.llm.simple8b import PackedIds, decode, encode
from tickerloom.llm.vocabularies import TextEncoder
from tickerloom.llm.words import text_or_empty
from tickerloom.operators.ranking import with_running_aggregates
from tickerloom.scratch import stage
from tickerloom.sources.files import Folder

MAGIC = b"SIMPLE8B"
SEGMENT_TEXT_BYTES = 4 * 2**20
SEGMENTS_PER_TASK = 16

_N_ARRAYS = 7
_SEGMENTS = "part bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, end_id: int
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    `path` must not already contain token files, and must be accessible to PyArrow on every executor.
    Null or empty text produces only `end_id`. Null document ids sort last. Rows with duplicate ids
    are all written, ordered deterministically by text hash.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{folder.uri} holds token files already")
    uri = folder.uri
    get_encoder = broadcast_per_worker(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"part-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
        fs, root = _file_system(uri)
        fs.create_dir(root)
        segments = []
        with fs.open_output_stream(f"{root}/{filename}") as file:
            for chunk in pieces(chain([first_batch], batches), SEGMENT_TEXT_BYTES):
                ids, offsets = get_encoder().encode(chunk["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                segment = _serialize_segment(
                    chunk["doc_id"], ids, offsets + np.arange(len(offsets))
                )
                location = {
                    "part": partition_id,
                    "file": filename,
                    "offset": file.tell(),
                }
                segments.append(
                    location | {"n_bytes": len(segment), "n_tokens": len(ids)}
                )
                file.write(segment)
        yield pa.RecordBatch.from_pylist(segments)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = stage(sorted_texts.mapInArrow(write_partition, _SEGMENTS))
    totals = with_running_aggregates(
        segments, [], ["part", "offset"], F.sum, {"end": col("n_tokens")}
    )
    manifest = totals.selectExpr(
        "file", "offset", "n_bytes", "end - n_tokens AS start", "n_tokens"
    )
    manifest.write.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start` and token `ids`.

    `ids` is binary for use by data loaders: little-endian uint32 values, including the end id.
    """
    uri = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(uri)
        for segment in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{segment['file']}") as file:
                content = file.read_at(segment["n_bytes"], segment["offset"])
            doc_ids, ids, offsets = _deserialize_segment(content)
            buffers = [
                tokens.tobytes()
                for tokens in np.split(ids.astype("<u4"), offsets[1:-1])
            ]
            starts = offsets[:-1] + segment["start"]
            yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": buffers})

    manifest = spark.read.parquet(f"{uri}/manifest")
    n_tasks = max(
        manifest.count() // SEGMENTS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(n_tasks).mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _serialize_segment(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    doc_id_arrays = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    arrays = [*doc_id_arrays, offsets, *vars(encode(ids)).values()]
    lengths = np.array([len(array) for array in arrays])
    return MAGIC + b"".join(
        array.astype("<u8").tobytes() for array in (lengths, *arrays)
    )


def _deserialize_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    lengths, body = np.split(
        np.frombuffer(segment, "<i8", offset=len(MAGIC)), [_N_ARRAYS]
    )
    if not segment.startswith(MAGIC) or lengths.sum() != len(body):
        raise ValueError("a segment of a token file is damaged or cut off")
    arrays = np.split(body, lengths_to_offsets(lengths)[1:-1])
    doc_ids, is_null, offsets, words, word_offsets, escapes, escape_offsets = arrays
    packed = PackedIds(
        words.view("<u8"), word_offsets, escapes.view("<u8"), escape_offsets
    )
    return pa.array(doc_ids, mask=is_null.astype(bool)), decode(packed), offsets
