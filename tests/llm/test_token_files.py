"""Test that Huffman code lengths are optimal and that token files round-trip exactly."""

import os
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routelint.errors import SettingError
from routelint.llm import queries
from routelint.llm.kernels import huffman, tokens
from routelint.llm.token_files import read_token_files, write_token_files
from routelint.session import overridden
from tests.llm.support import documents, edge_case_rows, generate_text, run_sql
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\u0085  　.,'é漢😀7²",
    *("  ", "\n\n", "the", "'s", "'ll", "A", "<|endoftext|>", "<|"),
]


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


@pytest.fixture(scope="module")
def encoder():
    return tokens.create_encoder(
        Path(tokenizer_file()).read_text(encoding="utf-8"), "<u2"
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = huffman.compute_code_lengths(np.array(counts), max_bits).tolist()
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    valid_lengths = [
        candidate
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert np.dot(lengths, counts) == (np.array(valid_lengths) @ counts).min()


def test_codes_are_canonical():
    code = huffman.HuffmanCode(np.array([2, 1, 0, 3, 3], dtype=np.uint8))
    payload, _ = code.encode(np.array([1, 0, 3, 4]))
    assert payload == bytes([0b0_10_110_11, 0b1_0000000])


def test_decoding_can_start_at_any_checkpoint():
    symbols = np.random.default_rng(1).integers(0, 40, 3000)
    code = huffman.HuffmanCode(
        huffman.compute_code_lengths(2 ** np.arange(40), huffman.MAX_CODE_BITS)
    )
    payload, checkpoints = code.encode(symbols)
    for start_index in (0, 1, len(checkpoints) - 1):
        expected = symbols[start_index * huffman.CHECKPOINT_SYMBOLS :]
        assert (
            code.decode(payload, checkpoints[start_index:], len(expected)) == expected
        ).all()


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_round_trip_returns_all_rows_in_doc_id_order(spark, tmp_path, name):
    rows = [
        (seed * 7 % 61, generate_text(seed, 5 * seed)) for seed in range(61)
    ] + edge_case_rows()
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows), tmp_path, tokenizer_file(name), block_tokens=999
        )
    decoded = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [(doc_id, pack_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in decoded], expected)
    assert [row.start for row in decoded] == [
        0,
        *accumulate(row.n_tokens for row in decoded[:-1]),
    ]
    sorted_doc_ids = [*sorted(doc_id for doc_id, _ in rows[:-1]), None]
    assert [row.doc_id for row in decoded] == sorted_doc_ids
    files = sorted(tmp_path.glob("blocks/*.parquet"))
    blocks = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1 and sum(blocks, []) == sorted_doc_ids


@pytest.mark.parametrize("rows", [[], [(4, None)]])
def test_handles_empty_corpus_and_null_text(spark, tmp_path, rows):
    write_token_files(documents(spark, rows), tmp_path, tokenizer_file())
    assert_same_rows(
        read_token_files(spark, tmp_path), [(4, 0, 1, bytes(4))] * len(rows)
    )


def test_rejects_max_code_bits_too_small_for_vocabulary(spark, tmp_path):
    with pytest.raises(SettingError):
        write_token_files(
            documents(spark, []), tmp_path, tokenizer_file(), max_code_bits=15
        )


def test_query_checksums_match_tokenizer_and_files_are_compact(
    spark, medium_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_offset = 0
    expected = []
    for doc_id, text in run_sql(
        "SELECT doc_id, text FROM documents ORDER BY 1", medium_dir
    ):
        packed_ids = pack_token_ids(tokenizer, text)
        expected.append(
            (doc_id, token_offset, len(packed_ids) // 4, zlib.crc32(packed_ids))
        )
        token_offset += len(packed_ids) // 4
    assert_same_rows(
        queries.token_output(spark, medium_dir, output_dir=tmp_path), expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
        < 1.25 * token_offset
    )
