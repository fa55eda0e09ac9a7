"""Queries that run each operator on a full corpus, given a Spark session and a folder of tables.

The folder contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

import os
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, length, sha2, size

from marketlens.llm import bpe
from marketlens.llm.html_extraction import extract_main_text
from marketlens.llm.language import identify_language, train_dictionaries
from marketlens.llm.mixing import cycling_weights, mix_sources
from marketlens.llm.near_duplicates import cluster_near_duplicates
from marketlens.llm.quality_classifier import score_quality
from marketlens.llm.quality_rules import apply_quality_rules
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.tokenizing import tokenize
from marketlens.llm.toxicity import score_toxicity, train_toxicity
from marketlens.llm.training import is_held_out
from marketlens.llm.vector_search import quantize, top_k
from marketlens.workspace import scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Brute-force DuckDB reference query for `embedding_neighbours`.
EMBEDDING_NEIGHBOURS_SQL = (
    files(__package__) / "sql" / "embedding_neighbours.sql"
).read_text()


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and quality rule results for its language and source."""
    results = apply_quality_rules(read_corpus(spark, folder))
    return results.drop("n_lines", "n_capitals", "n_non_letters")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using dictionaries trained without held-out documents."""
    docs = read_corpus(spark, folder)
    dictionaries = train_dictionaries(docs.filter(~is_held_out()))
    return identify_language(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_margin").alias("margin"),
        col("lang_accepted").alias("kept"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    labels = read_corpus(spark, folder, "labels").filter(~is_held_out())
    scores = score_quality(
        read_corpus(spark, folder), labels, host="source", path="lang"
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself.

    Embeddings are quantized in steps of 1/64.
    """
    embeddings = read_corpus(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, its length and the number of blocks removed by each step."""
    texts = extract_main_text(read_corpus(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(*texts.columns[:3], n_chars, *texts.columns[3:])


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(read_corpus(spark, folder), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the held-out labels."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    model = train_toxicity(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return cluster_near_duplicates(read_corpus(spark, folder))


def token_file_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset.

    If `output` is omitted, this is a dry run that writes to the shared checkpoint folder.
    """
    output = output or scratch_folder(spark, "tokens")
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    tokens = tokenize(
        read_corpus(spark, folder), tokenizer_file, END_OF_DOCUMENT, packed=True
    )
    write_token_files(tokens, output)
    return read_token_files(spark, output).select(
        "doc_id", "start", size("ids").cast("long").alias("n_tokens"), "ids_crc32"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, weighting sources 5, 2, 1, 5, ... in name order."""
    docs = read_corpus(spark, folder).select("doc_id", "text", "source")
    mix = mix_sources(docs, cycling_weights)
    source_targets = pa.table(
        {
            "name": pa.array(list(mix.sizes), pa.string()),
            "source_size": pa.array(mix.sizes.values(), pa.int64()),
            "target": pa.array([mix.targets[name] for name in mix.sizes], pa.float64()),
        }
    )
    join_cond = col("source").eqNullSafe(col("name"))
    return mix.documents.join(
        broadcast(spark.createDataFrame(source_targets)), join_cond
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )
