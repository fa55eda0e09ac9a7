import random
import tracemalloc
from itertools import pairwise

import pyarrow as pa
import pytest

from marketlens.llm import bpe
from marketlens.llm.queries import RANK_FILE, tokenizer_path
from marketlens.llm.tasks import map_batches
from marketlens.llm.words import pretokenize
from tests.llm.prose import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_rows


def make_fuzz_texts(count):
    """Generate short random texts that exercise pretokenization edge cases."""
    rng = random.Random(0)
    fragments = [
        *"aaab  \n\t.,,'7é×÷#я漢🐾!=\xa0\u2003\x85\x1f",
        "'s",
        "'ll",
        " the",
        "\r\n",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary(spark, tokenizer_dir):
    return bpe.Vocabulary.from_file(tokenizer_path(RANK_FILE, tokenizer_dir))


def test_pretokenize_preserves_token_ids(expected_ids):
    texts = make_fuzz_texts(3000)
    words, offsets = pretokenize(pa.array(["skipped", *texts]).slice(1))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        text_words = words[start:end].to_pylist()
        assert [
            token for word in text_words for token in expected_ids(word)
        ] == expected_ids(text)


@pytest.mark.parametrize("table_words", [0, 300, 100_000])
def test_encode_matches_reference_and_round_trips(
    spark, vocabulary, expected_ids, table_words
):
    texts = [*EDGE_CASE_TEXTS, *make_fuzz_texts(300), "ab" * 4000, "=" * 999]
    texts += [prose(1, 500, lang) for lang in LANGUAGES]
    rows = [*enumerate(texts), *[(None, "no id")] * 2]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "ids", "runs", "word"
    )
    encoded_df = bpe.encode(docs_df, vocabulary, table_words)
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert collect_rows(
        encoded_df.withColumn("back", vocabulary.decode("ids"))
    ) == sort_rows(expected)


def test_task_peak_memory_is_below_twice_batch_size(spark, vocabulary, monkeypatch):
    text, peak_bytes = prose(1, 1000), []
    num_rows = 8_000_000 // len(text)
    batch = pa.record_batch({"doc_id": range(num_rows), "text": [text] * num_rows})

    def profiled_map_batches(df, process, schema):
        tracemalloc.start()
        try:
            assert sum(map(len, process(iter([batch]))))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        return map_batches(df, process, schema)

    monkeypatch.setattr(bpe, "map_batches", profiled_map_batches)
    bpe.encode(documents(spark, [text]), vocabulary)
    assert len(peak_bytes) == 2 and max(peak_bytes) < 2 * batch.nbytes


def test_word_table_returns_ids_for_known_words_and_null_otherwise(spark):
    ids_by_word = {f" {'é' * (i % 20)}{i}": [i] * (1 + i % 3) for i in range(70_000)}
    word_ids_df = create_df(spark, "word string, ids array<int>", ids_by_word.items())
    table = bpe._WordTable(bpe._write_word_table(word_ids_df))
    words = [*ids_by_word, *(f"{word}?" for word in ids_by_word), *ids_by_word]
    assert table.ids_of(pa.array(words)).to_pylist() == [
        ids_by_word.get(word) for word in words
    ]


def test_encode_returns_no_rows_for_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).count() == 0


def test_lower_ranks_merge_first_and_decode_skips_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    vocab = bpe.Vocabulary(ranks)
    df = create_df(
        spark, "text string, ids array<int>", [("abcaaa", [256, 999, None, -1, 0xFF])]
    )
    actual = df.select(
        vocab.encode("text").alias("ids"), vocab.decode("ids").alias("back")
    ).first()
    assert tuple(actual) == ([97, 256, 258, 97], b"bc\xff")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
