"""Text tokenization, and encoding and decoding of token ids as Huffman-coded blocks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from routelint.kernels.arrays import numbers
from routelint.llm.kernels.huffman import HuffmanCode
from routelint.llm.kernels.text import lengths_to_offsets, pack, iter_chunks, unpack

MAX_CACHED_PIECES = 1 << 20
_PIECES_PER_CALL = 64

# UTF-8 lead bytes of all whitespace characters, from the tab to the ideographic space.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def get_token_id_dtype(vocabulary_size: int) -> str:
    """Return the NumPy dtype used to serialize token ids between pipeline steps."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


class WholeTextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        self.tokenizer, self.dtype = tokenizer, dtype

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets."""
        return self._tokenize(texts.to_pylist())

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), self.dtype), lengths_to_offsets(
            lengths
        )


class PieceEncoder(WholeTextEncoder):
    """Encoder that produces a byte-level tokenizer's ids several times faster by caching words.

    Such a tokenizer never merges a word with more than one leading whitespace character, or a
    letter with the punctuation after it. Texts are split at those boundaries, and the ids of each
    piece are cached.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        super().__init__(tokenizer, dtype)
        self._known: dict[bytes, bytes] = {}
        self._token_bytes = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._starts_word = np.ones(256, dtype=bool)
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack(texts)
        bounds = self._piece_edges(data, offsets)
        pieces = pack(data, bounds).dictionary_encode()
        piece_ids = pa.array(
            self._ids_of(pieces.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids, piece_offsets = unpack(piece_ids.take(pieces.indices), self.dtype)
        encoded_texts = pack(ids, piece_offsets[np.searchsorted(bounds, offsets)])
        if self._has_added_token(data.tobytes()):
            pairs = zip(texts.cast(pa.binary()).to_pylist(), encoded_texts.to_pylist())
            reencoded = [
                self._alone(text) if self._has_added_token(text) else x
                for text, x in pairs
            ]
            encoded_texts = pa.array(reencoded, pa.binary())
        return unpack(encoded_texts, self.dtype)

    def _piece_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        byte, next_byte = data[:-1], data[1:]
        is_boundary[:-2] = (
            (byte == ord(" ")) | (byte == ord("\n"))
        ) & self._starts_word.take(next_byte)
        is_boundary[offsets - 1] = False
        next_is_punctuation = (next_byte == ord(".")) | (next_byte == ord(","))
        is_boundary[1:-1] |= (
            (byte >= ord("a")) & (byte <= ord("z")) & next_is_punctuation
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        cache = self._known
        # Frequent pieces tend to be cached early, so evict the newest entries first.
        while len(cache) > MAX_CACHED_PIECES:
            cache.popitem()
        cached_ids = list(map(cache.get, pieces))
        self._learn([piece for piece, ids in zip(pieces, cached_ids) if ids is None])
        return [ids or cache[piece] for piece, ids in zip(pieces, cached_ids)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Tokenize and cache pieces. Plain words are batched, then separated by token lengths."""
        words = []
        for piece in pieces:
            if piece[0] in b" \n" and piece[1:].decode().isalnum():
                words.append(piece)
            else:
                self._known[piece] = self._alone(piece)
        if self._has_added_token(b"".join(words)):
            self._known.update((word, self._alone(word)) for word in words)
            return
        lines = [b"".join(group).decode() for group in batched(words, _PIECES_PER_CALL)]
        ids, _ = self._tokenize(lines)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        self._known.update(zip(words, pack(ids, id_offsets).to_numpy(False)))

    def _alone(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def _has_added_token(self, text: bytes) -> bool:
        """Check whether the text contains added tokens, which have their own splitting rules."""
        return any(token in text for token in self._added)


def create_encoder(definition: str, dtype: str) -> WholeTextEncoder:
    """Create the fastest compatible encoder for a tokenizer's JSON definition.

    Tokenizer parallelism is disabled by default, since each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (PieceEncoder if PieceEncoder.suits(tokenizer) else WholeTextEncoder)(
        tokenizer, dtype
    )


def tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Yield (doc_id, ids) for each document, with ``end_id`` appended to its token ids.

    The encoder is cached in the broadcast value, which a worker reuses across tasks.
    """
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = create_encoder(worker_state["definition"], dtype)
    for batch in iter_chunks(batches):
        ids, offsets = worker_state["encoder"].encode(batch["text"])
        ids_with_eos = pack(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})


def count_ids(
    batches: Iterator[pa.RecordBatch], vocabulary_size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary_size, dtype=np.int64)
    for batch in iter_chunks(batches, "ids"):
        ids, _ = unpack(batch["ids"], get_token_id_dtype(vocabulary_size))
        counts += np.bincount(ids, minlength=vocabulary_size)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"token_id": seen_ids, "uses": counts[seen_ids]})


def encode_blocks(
    batches: Iterator[pa.RecordBatch], lengths: np.ndarray, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Encode the documents of one shard as Huffman-coded blocks, preserving input order."""
    codec = HuffmanCode(lengths)
    dtype = get_token_id_dtype(len(lengths))
    shard_offset = 0
    for batch in iter_chunks(batches, "ids", block_tokens * np.dtype(dtype).itemsize):
        ids, offsets = unpack(batch["ids"], dtype)
        payload, checkpoints = codec.encode(ids)
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "start_in_shard": [shard_offset],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "doc_tokens": [np.diff(offsets)],
                "n_tokens": [len(ids)],
                "checkpoints": [checkpoints],
                "payload": [payload],
            }
        )
        shard_offset += len(ids)


def decode_blocks(
    batches: Iterator[pa.RecordBatch], lengths: np.ndarray, shard_starts: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Decode each block into one (doc_id, start, n_tokens, ids) row per document."""
    codec = HuffmanCode(lengths)
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        offsets = lengths_to_offsets(numbers(block["doc_tokens"].values))
        checkpoints = numbers(block["checkpoints"].values)
        ids = codec.decode(block["payload"].as_py(), checkpoints, offsets[-1])
        start = shard_starts[block["shard"].as_py()] + block["start_in_shard"].as_py()
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "start": start + offsets[:-1],
                "n_tokens": block["doc_tokens"].values,
                "ids": pack(ids.astype("<u4", copy=False), offsets),
            }
        )
