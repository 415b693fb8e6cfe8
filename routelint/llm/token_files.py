"""Read and write Huffman-coded token ids, stored in ascending ``doc_id`` order.

All blocks share one canonical Huffman code built from corpus-wide token counts. The code is
length-limited, so decoding a token takes one lookup in a small table. A token file folder contains
three Parquet tables:

``blocks``
    Whole documents, one file per ``shard``. A block lists its ``doc_ids`` and ``doc_tokens``, and
    its ``payload`` holds the encoded tokens, most significant bit first. ``checkpoints`` are the
    bit offsets of every 256th token; decoding can start at any of them, without any other block.
``shards``
    The ``start`` offset of each shard in the global token sequence.
``code``
    The ``code_length`` of each ``token_id`` in use. It is written last, and marks the folder as
    complete.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr
from tokenizers import Tokenizer

from routelint.errors import SettingError
from routelint.kernels.arrays import numbers
from routelint.llm.corpus import select_unicode_texts
from routelint.llm.kernels import huffman, tokens
from routelint.llm.kernels.text import lengths_to_offsets
from routelint.llm.staging import scratch_space, stage

_BLOCK_SCHEMA = (
    "shard BIGINT, start_in_shard BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, "
    "n_tokens BIGINT, checkpoints ARRAY<BIGINT>, payload BINARY"
)

# Blocks are large rows that don't compress; Parquet's defaults would buffer thousands of them.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    max_code_bits: int = 18,
    block_tokens: int = 1 << 19,
) -> None:
    """Tokenize each text, append ``end_id``, and write the encoded ids to ``folder``.

    The folder must not already contain token files. Rows are not deduplicated, so documents
    upsampled by a data mix keep all their copies. Rows with the same id are ordered by a hash of
    their tokens, and null ids sort last. A null or empty text produces only the end id, a long
    text extends its block, and empty input produces no blocks.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary_size = (
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), end_id) + 1
    )
    if not (vocabulary_size - 1).bit_length() <= max_code_bits <= huffman.MAX_CODE_BITS:
        raise SettingError(
            f"max_code_bits must allow {vocabulary_size} codes and not exceed "
            f"{huffman.MAX_CODE_BITS}"
        )
    with scratch_space(spark):
        tokenized = _tokenize(documents, tokenizer_json, end_id, vocabulary_size)
        code_lengths = huffman.compute_code_lengths(
            _count_ids(tokenized, vocabulary_size), max_code_bits
        )
        sort_keys = asc_nulls_last("doc_id"), "content", "copy"
        encode = partial(
            tokens.encode_blocks, lengths=code_lengths, block_tokens=block_tokens
        )
        ordered = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = ordered.mapInArrow(encode, _BLOCK_SCHEMA)
        blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{folder}/blocks")
    _write_single_file(spark, _read_shard_offsets(spark, folder), f"{folder}/shards")
    used_ids = np.flatnonzero(code_lengths)
    code_table = pa.table(
        {"token_id": used_ids, "code_length": code_lengths[used_ids].astype(np.int32)}
    )
    _write_single_file(spark, code_table, f"{folder}/code")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and the decoded ``ids`` of each stored document.

    ``start`` is the document's global token offset. ``ids`` is binary: little-endian unsigned
    32-bit integers, including the end id.
    """
    code_table = spark.read.parquet(f"{folder}/code").toArrow()
    token_ids = numbers(code_table["token_id"])
    code_lengths = np.zeros(token_ids.max(initial=0) + 1, dtype=np.uint8)
    code_lengths[token_ids] = numbers(code_table["code_length"])
    shard_starts = dict(spark.read.parquet(f"{folder}/shards").collect())
    return _read_blocks(spark, folder).mapInArrow(
        partial(tokens.decode_blocks, lengths=code_lengths, shard_starts=shard_starts),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _tokenize(
    documents: DataFrame, tokenizer_json: str, end_id: int, vocabulary_size: int
) -> DataFrame:
    """Return (doc_id, ids) plus tie-breaker keys that let many copies of one row span shards."""
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    tokenize = partial(
        tokens.tokenize,
        tokenizer=tokenizer_broadcast,
        end_id=end_id,
        dtype=tokens.get_token_id_dtype(vocabulary_size),
    )
    tokenized = stage(
        select_unicode_texts(documents)
        .mapInArrow(tokenize, "doc_id BIGINT, ids BINARY")
        .selectExpr(
            "*", "xxhash64(ids) AS content", "monotonically_increasing_id() AS copy"
        ),
        codec="zstd",
    )
    tokenizer_broadcast.unpersist()
    return tokenized


def _count_ids(tokenized: DataFrame, vocabulary_size: int) -> np.ndarray:
    count_ids = partial(tokens.count_ids, vocabulary_size=vocabulary_size)
    totals = (
        tokenized.select("ids")
        .mapInArrow(count_ids, "token_id BIGINT, uses BIGINT")
        .groupBy("token_id")
        .agg(expr("sum(uses) AS uses"))
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, dtype=np.int64)
    counts[numbers(totals["token_id"])] = numbers(totals["uses"])
    return counts


def _read_shard_offsets(spark: SparkSession, folder: str) -> pa.Table:
    sizes = (
        _read_blocks(spark, folder)
        .groupBy("shard")
        .agg(expr("sum(n_tokens) AS n_tokens"))
    )
    sizes = sizes.toArrow().sort_by("shard")
    return pa.table(
        {
            "shard": sizes["shard"],
            "start": lengths_to_offsets(numbers(sizes["n_tokens"]))[:-1],
        }
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _write_single_file(spark: SparkSession, table: pa.Table, path: str) -> None:
    spark.createDataFrame(table).coalesce(1).write.parquet(path)
