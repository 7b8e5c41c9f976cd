"""Byte-preserving tokenizers that operate on Arrow batches of texts."""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor

from tickerloom.llm.token_counts import SPLIT_PATTERN

IDS = pa.list_(pa.int32())

# Size limit of each worker's token cache, in bytes of cached words. Entries are never evicted.
REMEMBERED_BYTES = 6 * 2**20
WORDS_PER_CALL = 512

_SPACE = ord(" ")

# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEADS = bytes([*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_MAY_BEGIN_WHITE_SPACE = np.isin(np.arange(256), list(_WHITE_SPACE_LEADS))
_SPANS_WORDS = re.compile(rb"[^ ] (?![%b])" % _WHITE_SPACE_LEADS)

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteTokenizer(Protocol):
    """A picklable tokenizer that treats special token strings as plain text."""

    @property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token ID."""

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token IDs of each text. Every text must start with a space."""


class ByteLevelBpe:
    """A plain byte-level BPE in the JSON format of the `tokenizers` library.

    Its ids must rise with the order of its merges. They are then ranks, with which `tiktoken` gives
    the same tokens nine times as fast.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        merge_ids = [vocab.get("".join(merge).replace(" ", ""), -1) for merge in merges]
        is_supported = not config["normalizer"] and config["pre_tokenizer"].get(
            "use_regex"
        )
        if not is_supported or merge_ids != sorted(merge_ids):
            raise ValueError("not a plain byte-level BPE whose ids follow its merges")
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
        tokens = (
            token.translate(byte_decoder) for token in sorted(vocab, key=vocab.get)
        )
        self.token_bytes = pa.array(token.encode("latin-1") for token in tokens)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.token_bytes.to_pylist())}
        return tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, texts))


class SentencePieceTokenizer:
    """A tokenizer for SentencePiece models that add their own leading space to each text."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        def decode_token(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace("▁", " ").encode()

        return pa.array(map(decode_token, range(len(self._processor))))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode([text[1:] for text in texts], num_threads=1)


class JointEncoder:
    """Encodes texts with multiple tokenizers, deduplicating and caching words.

    A *word* starts at a single space followed by a non-whitespace character. If any vocabulary has
    a token that could span this boundary, texts are encoded without splitting.
    """

    def __init__(self, tokenizers: Sequence[ByteTokenizer]) -> None:
        self._tokenizers = tokenizers
        tokens = (
            token
            for tokenizer in tokenizers
            for token in tokenizer.token_bytes.to_pylist()
        )
        self._by_word = not any(map(_SPANS_WORDS.search, tokens))
        self._words = pa.array([], pa.binary())
        self._ids = [pa.array([], IDS) for _ in tokenizers]

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Prefix each text with a space and return one array of token ID lists per tokenizer.

        A text gets an empty list if it is empty or if any tokenizer fails to round-trip it exactly.
        """
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ").cast(
            pa.binary()
        )
        words, word_offsets = self._split(prefixed)
        encoded, is_lossless = [], pc.not_equal(texts, "")
        for tokenizer, word_tokens in zip(self._tokenizers, self._look_up(words)):
            offsets, ids = word_tokens.offsets.take(word_offsets), word_tokens.values
            decoded = pa.ListArray.from_arrays(offsets, tokenizer.token_bytes.take(ids))
            is_lossless = pc.and_(
                is_lossless, pc.equal(pc.binary_join(decoded, b""), prefixed)
            )
            encoded.append(pa.ListArray.from_arrays(offsets, ids))
        return [pc.if_else(is_lossless, ids, pa.scalar([], IDS)) for ids in encoded]

    def _split(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the words and each text's word offsets. `texts` must be a new, unsliced array."""
        _, offsets, data = texts.buffers()
        starts = text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        if self._by_word:
            content = np.frombuffer(data, np.uint8, text_offsets[-1])
            spaces = np.flatnonzero(content[:-1] == _SPACE)
            is_single = (content[spaces - 1] != _SPACE) & ~_MAY_BEGIN_WHITE_SPACE[
                content[spaces + 1]
            ]
            is_start = np.zeros(len(content) + 1, bool)
            is_start[text_offsets] = is_start[spaces[is_single]] = True
            starts = np.flatnonzero(is_start).astype(np.int32)
        buffers = [None, pa.py_buffer(starts), data]
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
        return words, starts.searchsorted(text_offsets)

    def _look_up(self, words: pa.BinaryArray) -> list[pa.ListArray]:
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch's words (the smaller side) and probe it with the cache.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        uncached = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))

        id_chunks = [[ids] for ids in self._ids]
        for start in range(0, len(uncached), WORDS_PER_CALL):
            word_batch = (
                uncached.slice(start, WORDS_PER_CALL).cast(pa.string()).to_pylist()
            )
            for tokenizer, chunks in zip(self._tokenizers, id_chunks):
                chunks.append(pa.array(tokenizer.encode(word_batch), IDS))
        tables = list(map(pa.concat_arrays, id_chunks))
        if self._words.nbytes + uncached.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), tables
        return [table.take(cache_indices[dict_encoded.indices]) for table in tables]
