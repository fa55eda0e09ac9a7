"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
All stages except the last return only the columns of `documents`. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from marketlens.llm import bpe
from marketlens.llm.language import identify_language, train_dictionaries
from marketlens.llm.mixing import cycling_weights, mix_sources
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.queries import RANK_FILE, read_corpus, tokenizer_path
from marketlens.llm.toxicity import score_toxicity, train_toxicity
from marketlens.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on `labels`.

    If none of the documents are labeled, no rows are dropped. Null text is scored as empty text.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = train_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs, model)
        .filter(col("toxicity") < 0.5)
        .select(DOCUMENT_COLUMNS)
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently identified as one of the languages in `lang`.

    Null texts and texts without letters are also dropped. If no text has a `lang`, there is no
    training data and no rows are dropped. Existing `lang` values are not modified.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    if not (dictionaries := train_dictionaries(docs)):
        return docs
    return (
        identify_language(docs, dictionaries)
        .filter("lang_accepted")
        .select(DOCUMENT_COLUMNS)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cycling weights 5, 2, 1, 5, ..., assigned in name order, nulls last.

    The total word count is roughly preserved. Each document appears 0 to 3 times and keeps its id.
    """
    mixed = mix_sources(docs.select(DOCUMENT_COLUMNS), cycling_weights)
    return mixed.repeated().select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of `docs` into `doc_id`, `ids` and `n_tokens`. Null text has no tokens.

    `decoded_sha256` is the digest of the decoded ids, so it equals the digest of the input text.
    """
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(RANK_FILE))
    return bpe.encode(docs, vocabulary).select(
        "*",
        size("ids").cast("long").alias("n_tokens"),
        sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("near_dedup", drop_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared checkpoint folder."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
