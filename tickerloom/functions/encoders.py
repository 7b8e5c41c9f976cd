"""Text encoders and an Arrow UDF for embedding a text column."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickerloom.functions.matrices import to_vectors, normalize_rows
from tickerloom.functions.pieces import pieces
from tickerloom.functions.word_vectors import WordVectors, tokens_of
from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.schemas import EMBEDDING_DIMENSION
from tickerloom.sources.files import Folder

# Spark config key for the folder containing a pretrained or corpus-trained model.
MODEL_SETTING = "spark.tickerloom.model"

# Word vector file in a corpus-trained model's folder.
LEARNED_WORDS_FILE = "learnt_words.parquet"

EncodeBatch = Callable[[pa.Array], np.ndarray]


class Encoder(Protocol):
    """A picklable specification of a text embedding model."""

    @property
    def name(self) -> str:
        """The model name stored with each embedding."""

    @property
    def dimension(self) -> int:
        """The embedding dimension."""

    def load(self) -> EncodeBatch:
        """Load the model, once per task, and return a batch encoding function.

        The function returns one vector per text. Vectors need not be normalized.
        """


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of words (Weinberger et al., 2009).

    Requires no model files, but is purely lexical: texts are similar only if they share words.
    A token is a maximal run of letters and decimal digits in the lowercased text. The first four
    bytes of its MD5 digest determine the feature index, and the parity of the fifth sets the sign.
    """

    dimension: int = EMBEDDING_DIMENSION

    @property
    def name(self) -> str:
        return f"word-hashing-{self.dimension}"

    def load(self) -> EncodeBatch:
        return self._count_tokens

    def _slots(self, word: str) -> list[int]:
        """Return each token's hash bucket: 2 * feature index, plus 1 if its sign is negative."""
        tokens = tokens_of(word)
        digests = (
            hashlib.md5(token.encode(), usedforsecurity=False).digest()
            for token in tokens
        )
        return [
            2 * (int.from_bytes(d[:4], "big") % self.dimension) + d[4] % 2
            for d in digests
        ]

    def _count_tokens(self, texts: pa.Array) -> np.ndarray:
        # Hash each distinct word once per batch in Python; count occurrences in Arrow and NumPy.
        words = pc.ascii_split_whitespace(texts)
        encoded_words = words.flatten().dictionary_encode()
        buckets = [self._slots(word) for word in encoded_words.dictionary.to_pylist()]
        token_buckets = pa.array(buckets, pa.list_(pa.int64())).take(
            encoded_words.indices
        )
        row_indices = (
            pc.list_parent_indices(words)
            .take(pc.list_parent_indices(token_buckets))
            .to_numpy()
        )
        num_buckets = 2 * self.dimension
        counts = np.bincount(
            row_indices * num_buckets + token_buckets.flatten().to_numpy(),
            minlength=len(texts) * num_buckets,
        ).reshape(len(texts), num_buckets)
        return counts[:, 0::2] - counts[:, 1::2]


@dataclass(frozen=True)
class LearntEncoder:
    """An encoder backed by word vectors trained on stored passages and broadcast to workers."""

    name: str
    vectors: Callable[[], WordVectors]
    dimension: int = EMBEDDING_DIMENSION

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LearntEncoder":
        """Load the encoder from a folder on any file system that Spark can read."""
        vectors = WordVectors.from_table(
            spark.read.parquet(f"{folder}/{LEARNED_WORDS_FILE}").toArrow()
        )
        return cls(f"learnt-{vectors.digest()}", broadcast_per_worker(spark, vectors))

    def load(self) -> EncodeBatch:
        return self.vectors().encode


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained sentence encoder in ONNX format, with mean pooling.

    `folder` must contain `model.onnx` and `tokenizer.json` and be readable on every executor. Texts
    longer than `max_tokens` tokens are split into windows, whose outputs are pooled together.
    """

    folder: str
    dimension: int = EMBEDDING_DIMENSION
    max_tokens: int = 256
    batch_size: int = 32

    @property
    def name(self) -> str:
        return Path(self.folder).name

    def load(self) -> EncodeBatch:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)
        input_names = [model_input.name for model_input in model.get_inputs()]

        def encode(texts: pa.Array) -> np.ndarray:
            pooled = np.zeros((len(texts), self.dimension))
            # Batch texts of similar length together to minimize padding.
            sorted_indices = np.argsort(pc.binary_length(texts).to_numpy())
            for start in range(0, len(texts), self.batch_size):
                batch_indices = sorted_indices[start : start + self.batch_size]
                encodings = tokenizer.encode_batch(
                    texts.take(batch_indices).to_pylist()
                )
                windows = [
                    window for enc in encodings for window in (enc, *enc.overflowing)
                ]
                row_indices = np.repeat(
                    batch_indices, [1 + len(enc.overflowing) for enc in encodings]
                )
                inputs = {
                    "input_ids": np.array([w.ids for w in windows], np.int64),
                    "attention_mask": np.array(
                        [w.attention_mask for w in windows], np.int64
                    ),
                    "token_type_ids": np.array([w.type_ids for w in windows], np.int64),
                }
                hidden_states = model.run(
                    None, {name: inputs[name] for name in input_names}
                )[0]
                np.add.at(
                    pooled,
                    row_indices,
                    np.einsum("wtd,wt->wd", hidden_states, inputs["attention_mask"]),
                )
            return pooled

        return encode


@dataclass(frozen=True)
class SentenceTransformerEncoder:
    """An encoder backed by a model saved with the optional `sentence-transformers` package.

    `folder` must be readable on every executor. The package truncates at the model's token limit,
    so longer texts are recursively halved until each window fits. The window embeddings are then
    pooled, weighted by token count.
    """

    folder: str
    dimension: int = EMBEDDING_DIMENSION
    batch_size: int = 32

    @property
    def name(self) -> str:
        return Path(self.folder).name

    def load(self) -> EncodeBatch:
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(self.folder, local_files_only=True)
        max_tokens = model.max_seq_length - model.tokenizer.num_special_tokens_to_add()

        def split_text(text: str) -> list[tuple[str, int]]:
            num_tokens = len(model.tokenizer.tokenize(text))
            if num_tokens <= max_tokens or len(text) == 1:
                return [(text, max(num_tokens, 1))]
            space_index = text.rfind(" ", 1, len(text) // 2 + 1)
            split_index = (
                space_index if space_index > len(text) // 4 else len(text) // 2
            )
            return split_text(text[:split_index]) + split_text(text[split_index:])

        def encode(texts: pa.Array) -> np.ndarray:
            indexed_windows = [
                (n, *part)
                for n, text in enumerate(texts)
                for part in split_text(text.as_py())
            ]
            row_indices, windows, weights = zip(*indexed_windows)
            vectors = model.encode(list(windows), batch_size=self.batch_size)
            pooled = np.zeros((len(texts), vectors.shape[1]))
            np.add.at(pooled, list(row_indices), vectors * np.array(weights)[:, None])
            return pooled

        return encode


def get_configured_encoder(spark: SparkSession) -> Encoder:
    """Return the encoder configured for the session, defaulting to `HashingEncoder`."""
    folder = spark.conf.get(MODEL_SETTING, None)
    if not folder:
        return HashingEncoder()
    if Folder(spark, folder).exists(LEARNED_WORDS_FILE):
        return LearntEncoder.read(spark, folder)
    if Path(folder, "model.onnx").exists():
        return OnnxEncoder(folder)
    return SentenceTransformerEncoder(folder)


def load_vectorizer(
    encoder: Encoder, *, decimals: int | None = None, unit_length: bool = True
) -> Callable[[pa.Array], pa.Array]:
    """Load the encoder inside a task and return a function that encodes texts as `embed` does."""
    encode = encoder.load()

    def vectorize(texts: pa.Array) -> pa.Array:
        matrix = np.asarray(encode(texts.fill_null("")))
        if matrix.shape != (len(texts), encoder.dimension):
            raise ValueError(
                f"{encoder.name} should give {encoder.dimension} components per text, "
                f"but gave a matrix of shape {matrix.shape} for {len(texts)} texts"
            )
        if unit_length:
            matrix = normalize_rows(matrix)
        if decimals is not None:
            matrix = matrix.astype(np.float32).astype(np.float64).round(decimals)
        return to_vectors(matrix.astype(np.float32))

    return vectorize


def embed(
    text: Column | str,
    encoder: Encoder,
    *,
    decimals: int | None = None,
    unit_length: bool = True,
) -> Column:
    """Return the embedding of each text, optionally rounded. Nulls are encoded as empty strings."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectorize = load_vectorizer(encoder, decimals=decimals, unit_length=unit_length)
        yield from map(vectorize, pieces(batches))

    return arrow_udf(encode_batches, "array<float>")(text)
