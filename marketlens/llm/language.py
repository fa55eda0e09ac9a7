"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of sample passages. A document is
compressed with every dictionary and assigned the language that gives the smallest output.
Identification is a row-wise map and requires no shuffle.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    concat,
    create_map,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)

from marketlens.llm.tasks import iter_python_values, limit_arrow_batch_size

UNDETERMINED = "und"

# Every task holds all dictionaries in memory, so the number of languages is capped.
MAX_LANGUAGES = 500

_PASSAGE_CHARS = 256
_COMPRESSION_LEVEL = 6

# Long texts would soon match their own beginning instead of the dictionary, so they are compressed
# in chunks. Very short texts would be stored uncompressed, so they are repeated to a minimum size.
_CHUNK_BYTES = 1024
_MIN_BYTES = 128
_FRAME_OVERHEAD_BYTES = 9


def train_dictionaries(
    docs: DataFrame, dictionary_bytes: int = 65_536, sample_documents: int = 1000
) -> dict[str, bytes]:
    """Build a dictionary for each non-null `lang`, ordered from most to least common.

    Passages are sampled by hash from any position in about `sample_documents` texts per language.
    Duplicates are counted once, and texts without letters are ignored.
    """
    valid_docs = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    counts_df = valid_docs.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    text_counts = dict(counts_df.orderBy(desc("texts"), "lang").take(MAX_LANGUAGES + 1))
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not text_counts:
        return {}

    num_texts = create_map(
        *(lit(part) for entry in text_counts.items() for part in entry)
    )[col("lang")]
    passages = regexp_extract_all(
        _normalize_letters(), lit(f".{{1,{_PASSAGE_CHARS}}}"), 0
    )
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    passage_bytes = octet_length("passage")
    sampled_passages = (
        valid_docs.filter(pmod(xxhash64("text"), num_texts) < sample_documents)
        .select("lang", explode(passages).alias("passage"))
        .distinct()
        .withColumn("start", F.sum(passage_bytes).over(sample_window) - passage_bytes)
        .filter(col("start") < dictionary_bytes)
    )
    contents = {lang: bytearray() for lang in text_counts}
    for lang, passage, _ in sorted(
        sampled_passages.collect(), key=lambda row: row.start
    ):
        contents[lang] += passage.encode()
    return {
        lang: bytes(content[:dictionary_bytes]) for lang, content in contents.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Add language prediction columns based on the full `text`, replacing any with the same names.

    `lang_pred` is the language that compresses the text best, with ties broken by the order of
    `dictionaries`, and `lang_score` is the confidence, from 0 to 1. `lang_margin` is the fraction of
    bytes saved over the runner-up, which may be the no-dictionary baseline. `lang_accepted` is false
    if the margin is below `min_margin`, as it is for mixed texts, unknown languages and gibberish.

    Texts that are null or have no letters are labeled `und` with score 0 and are not accepted. The
    same applies to every text if `dictionaries` is empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    languages = list(dictionaries)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )
    result_type = pa.struct(
        [("lang", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
    )

    @arrow_udf("lang string, score double, margin double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(content) for content in (*broadcast_dicts.value, b"")
        ]
        for texts in batches:
            predictions = [
                _predict_language(text, languages, compressors)
                for text in iter_python_values(texts)
            ]
            yield pa.array(predictions, result_type)

    prediction = col("lang_pred")
    normalized_text = when(_has_letter(), _normalize_letters().cast("binary"))
    return docs.withColumn("lang_pred", classify(normalized_text)).withColumns(
        {
            "lang_pred": prediction["lang"],
            "lang_score": prediction["score"],
            "lang_margin": prediction["margin"],
            "lang_accepted": (prediction["score"] > 0)
            & (prediction["margin"] >= min_margin),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalize_letters() -> Column:
    """Lowercase and pad the text, replacing each run of non-letters with a single space."""
    padded = concat(lit(" "), lower("text"), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, source_size=_CHUNK_BYTES, dict_size=len(content)
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: bytes | None,
    languages: list[str],
    compressors: list[zstandard.ZstdCompressor],
) -> tuple[str, float, float]:
    if text is None or not languages:
        return UNDETERMINED, 0.0, 0.0
    text *= math.ceil(_MIN_BYTES / len(text))
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    sizes = np.array(
        [
            sum(
                len(compressor.compress(chunk)) - _FRAME_OVERHEAD_BYTES
                for chunk in chunks
            )
            for compressor in compressors
        ]
    )
    best = int(sizes[:-1].argmin())
    # Each extra byte halves a language's odds. Halving per bit would overstate the confidence.
    score = 1 / np.exp2(sizes[best] - sizes[:-1]).sum()
    return (
        languages[best],
        score,
        max(0.0, 1 - sizes[best] / np.delete(sizes, best).min()),
    )
