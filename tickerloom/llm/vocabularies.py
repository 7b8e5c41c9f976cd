"""Read tokenizer files and encode batches of texts as token ids."""

import os
import re
from collections.abc import Sequence
from itertools import compress, filterfalse, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tickerloom.llm.batches import split_words

WORDS_PER_CALL = 256
REMEMBERED_WORDS = 1_000_000

# A delimiter that encodes to a single token and rarely appears in text.
_DIVIDER = "\x01"

# ASCII and Latin-1 letters. A plain word consists of these, with an optional trailing "." or ",".
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+[.,]?")

_ID = np.dtype("<u4")


def read_tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Read a file as bytes from `folder`, defaulting to the `TOKENIZER_DIR` environment variable.

    Operators send the content to their tasks, so executors do not need a copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def read_tokenizer_file(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file as UTF-8 text. See `read_tokenizer_bytes`."""
    return read_tokenizer_bytes(name, folder).decode()


class TextEncoder:
    """Encodes whole texts with a tokenizer in the JSON format of the `tokenizers` library."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        encoded = _encode_each(self._tokenizer, texts.to_pylist())
        return _flatten(pa.array(encoded, pa.large_binary()))


class CachedWordEncoder(TextEncoder):
    """Speeds up encoding by encoding each distinct word once and caching the first words seen.

    Produces the same ids as `TextEncoder` if the tokenizer splits on whitespace and discards it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        probe = " Two words,\n\tand  more \r\n"
        encoded_text, *encoded_words = _encode_each(
            self._tokenizer, [probe, *probe.split()]
        )
        if encoded_text != b"".join(encoded_words):
            raise ValueError(
                "this tokenizer encodes white space, so it needs a TextEncoder"
            )
        self._for_plain_words = _simplify_tokenizer(self._tokenizer)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        parts = [self._look_up(part) for part in self._parts(dict_array.dictionary)]
        encoded = pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))
        ids, offsets = _flatten(encoded.take(dict_array.indices))
        return ids, offsets[word_offsets]

    def _parts(self, words: pa.Array) -> list[pa.Array]:
        """Lowercase plain words and split off trailing punctuation, if the tokenizer does too."""
        if self._for_plain_words is self._tokenizer:
            return [words]
        is_plain = pc.match_substring_regex(words, f"^{_PLAIN_WORD.pattern}$")
        normalized = pc.ascii_lower(pc.ascii_rtrim(words, ".,"))
        commas = pc.if_else(pc.ends_with(words, ","), ",", "")
        punctuation = pc.if_else(pc.ends_with(words, "."), ".", commas)
        return [
            pc.if_else(is_plain, normalized, words),
            pc.if_else(is_plain, punctuation, ""),
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached = pa.array(list(map(self._known.get, distinct_words)), pa.large_binary())
        is_miss = cached.is_null()
        misses = list(
            compress(distinct_words, is_miss.to_numpy(zero_copy_only=False).tolist())
        )
        encoded = pa.array(
            list(map(self._learn(misses).get, misses)), pa.large_binary()
        )
        return pc.replace_with_mask(cached, is_miss, encoded).take(dict_array.indices)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        encoded = {}
        for tokenizer, select in (
            (self._for_plain_words, filter),
            (self._tokenizer, filterfalse),
        ):
            selected = select(_PLAIN_WORD.fullmatch, words)
            while batch := list(islice(selected, WORDS_PER_CALL)):
                encoded.update(zip(batch, _encode_words(tokenizer, batch)))
        self._known.update(islice(encoded.items(), REMEMBERED_WORDS - len(self._known)))
        return encoded


def _simplify_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Return a cheaper, regex-free tokenizer if plain words encode the same, else the original."""
    simplified = Tokenizer(tokenizer.model)
    simplified.normalizer = normalizers.Lowercase()
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    simplified.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.BertPreTokenizer(), byte_level]
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    words = [_LETTERS, _LETTERS[::-1], *_LETTERS, *filter(str.isalpha, added_tokens)]
    probes = [word + punctuation for word in words for punctuation in ("", ".", ",")]
    return (
        simplified
        if _encode_each(simplified, probes) == _encode_each(tokenizer, probes)
        else tokenizer
    )


def _encode_each(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, _ID).tobytes() for encoding in encodings]


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> list[bytes]:
    """Encode the words as one delimited string, falling back to slower per-word encoding."""
    encoded, delimiter = _encode_each(
        tokenizer, [f" {_DIVIDER} ".join(words), _DIVIDER]
    )
    is_delimiter = np.frombuffer(encoded, _ID) == int.from_bytes(delimiter, "little")
    split_offsets = np.flatnonzero(is_delimiter) * _ID.itemsize
    if len(delimiter) != _ID.itemsize or len(split_offsets) != len(words) - 1:
        return _encode_each(tokenizer, words)
    starts = [0, *(split_offsets + _ID.itemsize).tolist()]
    ends = [*split_offsets.tolist(), None]
    return [encoded[start:end] for start, end in zip(starts, ends)]


def _flatten(encoded: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and element offsets of a newly built (unsliced) array."""
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded) + 1) // _ID.itemsize
    return np.frombuffer(data or b"", _ID, offsets[-1]), offsets
