"""TF-IDF weighted bags of words, and the learned word vectors that turn them into embeddings."""

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.functions.matrices import to_matrix, to_vectors, normalize_rows
from tickerloom.schemas import EMBEDDING_DIMENSION

# Number of leading embedding dimensions used for topics. The rest hold hashed word features.
TOPICS = 96

_TEXTS_PER_BLOCK = 128

# Weights are quantized to multiples of this, and topics use half precision. Their products then sum
# without rounding error, so a text's embedding does not depend on the other texts in its batch.
_WEIGHT_GRID = 2.0**-8


def tokens_of(text: str) -> list[str]:
    """Lowercase the text and tokenize it into maximal runs of letters and decimal digits."""
    return "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in text.lower()
    ).split()


@dataclass(frozen=True)
class Bags:
    """Sparse document-term matrix: text `rows[i]` has `words[columns[i]]` `counts[i]` times."""

    words: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        # Tokenize each distinct word once in Python; Arrow and NumPy do the per-occurrence work.
        raw_words = pc.ascii_split_whitespace(texts)
        encoded = raw_words.flatten().dictionary_encode()
        token_lists = pa.array(
            map(tokens_of, encoded.dictionary.to_pylist()), pa.list_(pa.string())
        )
        words = token_lists.flatten().dictionary_encode()
        token_ids = pa.ListArray.from_arrays(token_lists.offsets, words.indices).take(
            encoded.indices
        )
        rows = (
            pc.list_parent_indices(raw_words)
            .take(pc.list_parent_indices(token_ids))
            .to_numpy()
        )
        keys, counts = np.unique(
            rows << 32 | token_ids.flatten().to_numpy(), return_counts=True
        )
        return cls(words.dictionary, keys >> 32, keys % 2**32, counts)


@dataclass(frozen=True)
class Vocabulary:
    """Known `words` and their log inverse document frequency (IDF), stored as `rarity`."""

    words: pa.Array
    rarity: np.ndarray

    def weigh(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's word ID and TF-IDF weight. Unknown words get -1 and the max IDF."""
        word_ids = (
            pc.index_in(bags.words, self.words).fill_null(-1).to_numpy()[bags.columns]
        )
        idf = np.append(self.rarity, self.rarity.max(initial=1))[word_ids]
        return (
            word_ids,
            np.ceil((1 + np.log(bags.counts)) * idf / _WEIGHT_GRID) * _WEIGHT_GRID,
        )


def dense_blocks(
    rows: np.ndarray, word_ids: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, word IDs, dense weights) per block of texts, skipping unknown words."""
    in_vocab = np.flatnonzero(word_ids >= 0)
    for entries in np.split(
        in_vocab, np.flatnonzero(np.diff(rows[in_vocab] // _TEXTS_PER_BLOCK)) + 1
    ):
        (text_indices, row_indices), (block_word_ids, column_indices) = map(
            np.unique_inverse, (rows[entries], word_ids[entries])
        )
        block = np.zeros((len(text_indices), len(block_word_ids)))
        block[row_indices, column_indices] = weights[entries]
        yield text_indices, block_word_ids, block


@dataclass(frozen=True)
class WordVectors:
    """A vocabulary and a `topics` matrix with one row per word."""

    vocabulary: Vocabulary
    topics: np.ndarray

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Embed texts by concatenating topic features and hashed word features, each L2-normalized.

        Topic features make texts on the same subject similar even if they share no words. Hashed
        features preserve names, numbers and out-of-vocabulary words, which topics do not capture.
        """
        bags = Bags.of(texts)
        num_buckets = EMBEDDING_DIMENSION - TOPICS
        word_ids, weights = self.vocabulary.weigh(bags)
        topic_features = np.zeros((len(texts), TOPICS))
        hashed_features = np.zeros((len(texts), num_buckets))
        for rows, block_word_ids, block in dense_blocks(bags.rows, word_ids, weights):
            topic_features[rows] = block @ self.topics[block_word_ids].astype(
                np.float64
            )
        checksums = map(zlib.crc32, bags.words.cast(pa.binary()).to_pylist())
        hashes = np.fromiter(checksums, np.int64)[bags.columns]
        np.add.at(
            hashed_features,
            (bags.rows, hashes % num_buckets),
            np.where(hashes >> 31, -weights, weights),
        )
        return np.hstack(
            [normalize_rows(topic_features), normalize_rows(hashed_features)]
        )

    def digest(self) -> str:
        """Return a hash identifying the model. Vectors from different models are not comparable."""
        words = " ".join(self.vocabulary.words.to_pylist()).encode()
        content = words + self.vocabulary.rarity.tobytes() + self.topics.tobytes()
        return hashlib.sha256(content).hexdigest()[:12]

    def as_table(self) -> pa.Table:
        """Return an Arrow table with one row per `word`, holding its `rarity` and `topics`."""
        vocabulary = self.vocabulary
        topics = to_vectors(self.topics.astype(np.float32))
        return pa.table(
            {"word": vocabulary.words, "rarity": vocabulary.rarity, "topics": topics}
        )

    @classmethod
    def from_table(cls, rows: pa.Table) -> "WordVectors":
        rows = rows.sort_by("word")
        vocabulary = Vocabulary(
            rows["word"].combine_chunks(), rows["rarity"].to_numpy()
        )
        topics = to_matrix(rows["topics"]) if rows.num_rows else np.empty((0, TOPICS))
        return cls(vocabulary, topics.astype(np.float16))
