"""Test the queries on sample tables against brute-force results or held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from marketlens.llm import queries
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def beside_documents(spark, folder):
    """Return a function that runs a query and joins its result to the documents and labels."""
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    docs = docs.merge(pd.read_parquet(f"{folder}/labels.parquet"), how="left")

    def run_query(query):
        result = query(spark, folder).toPandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return docs.merge(result, on="doc_id").sort_values("doc_id")

    return run_query


def test_quality_rules_agree_with_quality_labels(beside_documents):
    result = beside_documents(queries.quality_rule_verdicts)
    assert result.kept[(result.quality == 1) & ~result.base_failed].mean() > 0.99
    assert result.kept[result.quality == 0].mean() < 0.1


def test_held_out_language_accuracy(beside_documents):
    result = beside_documents(queries.document_languages)
    assert (
        result.held_out == [zlib.crc32(b"%d" % key) % 5 == 0 for key in result.doc_id]
    ).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_held_out_quality_accuracy(beside_documents):
    result = beside_documents(queries.quality_scores).dropna(subset="quality")
    assert (result.kept == result.quality)[result.held_out].mean() > 0.97


def test_held_out_toxicity_accuracy(beside_documents):
    result = beside_documents(queries.toxicity_scores).dropna(subset="toxic")
    assert (result.predicted == result.toxic)[result.held_out].mean() > 0.95


def test_embedding_neighbours_match_reference_sql(spark, folder):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
        expected = conn.execute(queries.EMBEDDING_NEIGHBOURS_SQL).fetchall()
    assert_same_rows(queries.embedding_neighbours(spark, folder).collect(), expected)


def test_extracted_page_text_matches_article_content(spark, folder):
    def extract_article(page):
        article_html = page[page.index("<article>") : page.index("</article>")].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pd.read_parquet(f"{folder}/pages.parquet")
    result = pages.merge(queries.page_texts(spark, folder).toPandas(), how="left")
    assert result.text.tolist() == result.html.map(extract_article).tolist()
    assert (result.n_chars == result.text.str.len()).all()


def test_token_digests(beside_documents, expected_ids):
    result = beside_documents(queries.bpe_round_trip)
    for text, ids_digest, text_digest in zip(
        result.text, result.ids_sha256, result.decoded_sha256
    ):
        serialized_ids = " ".join(map(str, expected_ids(text)))
        assert ids_digest == hashlib.sha256(serialized_ids.encode()).hexdigest()
        assert text_digest == hashlib.sha256(text.encode()).hexdigest()


def test_token_file_checksums_and_offsets(beside_documents, expected_ids):
    result = beside_documents(queries.token_file_index)
    token_arrays = [
        np.array([*expected_ids(text), queries.END_OF_DOCUMENT], "<u4")
        for text in result.text
    ]
    assert result.ids_crc32.tolist() == [zlib.crc32(ids) for ids in token_arrays]
    assert (result.start + result.n_tokens).tolist() == np.cumsum(
        [len(ids) for ids in token_arrays]
    ).tolist()


def test_source_mix_meets_targets(beside_documents):
    result = beside_documents(queries.source_mix)
    source_totals = result.groupby("source").agg(
        {"size": "sum", "source_size": "max", "taken": "sum", "target": "max"}
    )
    assert (result.taken <= 3 * result["size"]).all()
    assert (source_totals["size"] == source_totals.source_size).all()
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.05
    )
