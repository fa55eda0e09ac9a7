import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketlens.llm.huffman import CanonicalCode, compute_code_lengths
from marketlens.llm.queries import TOKENIZER_FILE, tokenizer_path
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.tokenizing import tokenize
from tests.llm.prose import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import make_fuzz_texts
from tests.support import create_df, collect_rows

TOKEN_SCHEMA = "doc_id long, ids array<int>"


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [900, 1, 30, 2, 2, 70]]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert (np.dot(lengths, counts), np.sum(2.0**-lengths)) == (min_cost, 1)
    assert lengths.max() <= max_bits


def test_codes_are_canonical_and_blocks_decode_independently():
    code = CanonicalCode(np.array([9, 4, 7, 2]), np.array([1, 3, 2, 3]))
    data, byte_offsets, bit_offsets = code.encode(
        np.array([9, 7, 2, 4, 4]), np.array([0, 4, 4, 5])
    )
    assert (data, byte_offsets.tolist()) == (
        bytes([0b01011011, 0b10000000, 0b11100000]),
        [0, 2, 2, 3],
    )
    assert code.decode(data, bit_offsets[[4, 1]], np.array([1, 3])).tolist() == [
        4,
        7,
        2,
        4,
    ]


def test_per_word_tokenization_matches_reference_tokenizer(spark, tokenizer_dir):
    path = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(500),
        *(prose(1, 500, lang) for lang in LANGUAGES),
    ]
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    tokens_df = tokenize(
        with_conflicting_columns(documents(spark, texts), "ids"), path, end_id=2
    )
    assert collect_rows(tokens_df) == list(enumerate(expected))
    assert collect_rows(tokenize(documents(spark, [None]), path)) == [(0, [])]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    sizes = [0, 1, 255, 256, 257, 512, 0, 30_000, *rng.integers(0, 900, 60)]
    docs = [np.minimum(rng.zipf(1.3, size), 3000).tolist() for size in sizes]
    folder = tmp_path_factory.mktemp("tokens")
    tokens_df = with_conflicting_columns(
        create_df(spark, TOKEN_SCHEMA, enumerate(docs, start=-3)),
        "shard",
        "start",
        "bits",
    )
    write_token_files(
        tokens_df.repartition(5), str(folder), max_code_bits=12, max_shard_tokens=5000
    )
    return folder, docs


def test_token_files_round_trip_in_order(spark, written):
    folder, docs = written
    offsets = accumulate(map(len, docs), initial=0)
    expected = [
        (key, offset, ids, zlib.crc32(np.array(ids, "<u4")))
        for key, (offset, ids) in enumerate(zip(offsets, docs), start=-3)
    ]
    assert collect_rows(read_token_files(spark, str(folder))) == expected
    shards = sorted(
        folder.glob("documents/*/*.parquet"), key=lambda path: int(path.parent.name[6:])
    )
    stored = pa.concat_tables(
        pq.ParquetFile(shard).read() for shard in shards
    ).to_pydict()
    assert len(shards) > 5 and stored["doc_id"] == [row[0] for row in expected]
    assert sum(map(len, stored["bits"])) < sum(map(len, docs))


@pytest.mark.parametrize(
    ("first", "end"), [(0, 1), (300, 1300), (20_000, 20_010), (40_000, None)]
)
def test_reads_arbitrary_token_range(spark, written, first, end):
    folder, docs = written
    rows = collect_rows(
        read_token_files(spark, str(folder), first, end), "start", "ids"
    )
    assert rows[0][0] == first
    assert [token for _, ids in rows for token in ids] == sum(docs, [])[first:end]


def test_detects_corrupted_data(spark, written, tmp_path):
    # The copy is corrupted on purpose: each document's bytes are reversed.
    for name in ("code", "documents"):
        table = (
            pq.read_table(written[0] / name)
            .to_pandas()
            .drop(columns="shard", errors="ignore")
        )
        if "bits" in table:
            table["bits"] = [bits[::-1] for bits in table["bits"]]
        table.to_parquet(tmp_path / name)
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None)], [(0, 1, [])]),
        ([(1, [2**20 - 1, 0, 2**16])], [(0, 1, [2**20 - 1, 0, 2**16])]),
        (
            [(1, [7]), (1, [7]), (None, [7, 7])],
            [(0, None, [7, 7]), (2, 1, [7]), (3, 1, [7])],
        ),
    ],
)
def test_edge_case_rows_round_trip(spark, tmp_path, rows, expected):
    write_token_files(create_df(spark, TOKEN_SCHEMA, rows), str(tmp_path))
    assert (
        collect_rows(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
        == expected
    )


def test_rejects_out_of_range_token_ids(spark, tmp_path):
    with pytest.raises(Exception, match="token ids must lie between"):
        write_token_files(create_df(spark, TOKEN_SCHEMA, [(1, [3, -1])]), str(tmp_path))
    assert not any(tmp_path.iterdir())
