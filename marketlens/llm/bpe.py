"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each word starts as an array of byte tokens, and `aggregate` merges the lowest-ranked pair until no
mergeable pair remains. The ranks are a literal in the query plan. Merging is slow, so the corpus's
most frequent words are encoded once into a bounded lookup table that is distributed to every
executor. Rare words are encoded inline with the same expression. Python only pretokenizes text and
looks up words; all merging runs in Spark. Document text is never shuffled.
"""

import base64
import json
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    call_function,
    col,
    concat,
    concat_ws,
    flatten,
    floor,
    from_json,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlens.functions.columns import ColumnLike, as_column
from marketlens.llm.expressions import let, text_or_empty
from marketlens.llm.tasks import map_batches, split_text_batches
from marketlens.llm.words import SPLIT_PATTERN, pretokenize
from marketlens.workspace import materialize

# Longer words are excluded from the lookup table to bound its row size.
_MAX_TABLE_WORD_BYTES = 32

# Pretokenizing uses many times the input size in memory, which reused Python workers retain.
_BYTES_PER_BATCH = 2_000_000

# Must match the seed of Spark's `xxhash64`.
_HASH_SEED = 42

# Spark map lookups are linear scans, so the rank map is hashed into a prime number of buckets.
_NUM_BUCKETS = 8191

Encoder = Callable[[ColumnLike], Column]


class Vocabulary:
    """A trained BPE vocabulary of ranked byte strings. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._size = max(ranks.values()) + 1
        tokens = [None] * self._size
        merges = [{} for _ in range(_NUM_BUCKETS)]
        for token, rank in ranks.items():
            tokens[rank] = base64.b64encode(token).decode()
            if pair := _find_last_merge(token, ranks):
                key, bucket = divmod(
                    ranks[pair[0]] * self._size + ranks[pair[1]], _NUM_BUCKETS
                )
                # The lowest bit flags pairs of identical tokens, the only ones that can overlap.
                merges[bucket][key] = 2 * rank + (pair[0] == pair[1])
        rank_map = {
            "merges": merges,
            "bytes": [ranks[bytes([byte])] for byte in range(256)],
        }
        self._rank_map = _large_literal(
            rank_map, "merges array<map<string, long>>, bytes array<long>"
        )
        self._tokens = _large_literal(tokens, "array<binary>")

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: ColumnLike) -> Column:
        """Return token ids, encoding each `SPLIT_PATTERN` match separately. Null stays null."""
        return let(
            as_column(text),
            lambda bound_text: self.with_encoder(lambda encoder: encoder(bound_text)),
        )

    def with_encoder(self, body: Callable[[Encoder], Column]) -> Column:
        """Call `body` with an encoder function and return the expression it builds.

        The rank map is bound once at the top level. Spark copies an expression's string form at
        every level when rendering a plan, so a deeply nested literal costs hundreds of megabytes.
        """

        def build_expression(rank_map: Column) -> Column:
            def encoder(text: ColumnLike) -> Column:
                matches = regexp_extract_all(text, lit(f"(?U){SPLIT_PATTERN}"), 0)
                words = matches.cast("array<binary>")
                ids_per_word = transform(words, lambda word: self._fold(word, rank_map))
                return flatten(ids_per_word).cast("array<int>")

            return body(encoder)

        return let(self._rank_map, build_expression)

    def decode(self, ids: ColumnLike) -> Column:
        """Decode an array of token ids to bytes, skipping unknown and null ids."""

        # The casts preserve the raw bytes, even when a token is only part of a character.
        def concat_tokens(inputs: Column) -> Column:
            pieces = transform(
                inputs["ids"], lambda token_id: get(inputs["tokens"], token_id)
            )
            return concat_ws("", pieces.cast("array<string>")).cast("binary")

        return let(
            struct(self._tokens.alias("tokens"), as_column(ids).alias("ids")),
            concat_tokens,
        )

    def _fold(self, word: Column, rank_map: Column) -> Column:
        def make_state(pieces: Column, done: bool) -> Column:
            return struct(pieces.alias("pieces"), lit(done).alias("done"))

        def merge_step(acc: Column, _: Column) -> Column:
            pieces = acc["pieces"]

            def merge(ranks: Column) -> Column:
                merged = let(
                    array_min(ranks),
                    lambda min_rank: _merge_best_pairs(pieces, ranks, min_rank),
                )
                is_done = array_min(ranks).isNull()
                return when(is_done, make_state(pieces, True)).otherwise(
                    make_state(merged, False)
                )

            pairs = transform(
                pieces, lambda left, i: left * self._size + get(pieces, i + 1)
            )
            return when(acc["done"], acc).otherwise(
                let(transform(pairs, get_rank), merge)
            )

        def get_rank(pair: Column) -> Column:
            key = call_function("div", pair, lit(_NUM_BUCKETS)).cast("string")
            return rank_map["merges"][(pair % _NUM_BUCKETS).cast("int")][key]

        # ISO-8859-1 maps each byte to the code point with the same value.
        characters = split(F.decode(word, "ISO-8859-1"), "")
        byte_ids = transform(characters, lambda byte: rank_map["bytes"][F.ascii(byte)])
        steps = sequence(lit(1), length(word))
        return aggregate(steps, make_state(byte_ids, False), merge_step)["pieces"]


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, max_table_words: int = 1_000_000
) -> DataFrame:
    """Tokenize each document's full `text`, returning `doc_id` and token `ids` per input row.

    There are no special tokens, and the JVM's Unicode version defines letters and digits.
    `max_table_words` caps the frequent-word lookup table and affects only performance. Null or
    empty text produces no ids. Other columns are ignored.
    """
    texts_df = docs_df.select("doc_id", text_or_empty())
    frequent_words_df = _get_frequent_words(texts_df.select("text"), max_table_words)
    encoded_words_df = materialize(
        frequent_words_df.select("word", vocabulary.encode("word").alias("ids"))
    )
    # Distribute the lookup table as a single file so it is never loaded into driver memory.
    table_file = _write_word_table(encoded_words_df)
    docs_df.sparkSession.sparkContext.addFile(table_file)

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in split_text_batches(batches, _BYTES_PER_BATCH):
            if table is None:
                table = _WordTable(SparkFiles.get(table_file.rpartition("/")[2]))
            yield _look_up_token_ids(batch, table)

    def assemble_ids(encoder: Encoder) -> Column:
        def append_rare_word(known_ids: Column, word: Column) -> Column:
            return when(word.isNull(), known_ids).otherwise(
                concat(known_ids, encoder(word))
            )

        return flatten(zip_with("runs", "rare", append_rare_word))

    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<array<int>>, rare array<string>"
    ids = vocabulary.with_encoder(assemble_ids)
    return map_batches(texts_df, look_up_batches, schema).select(
        "doc_id", ids.alias("ids")
    )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Return the pair that merges into `token`, if any. Merge order is the same in every word."""
    pieces = [token[i : i + 1] for i in range(len(token))]
    while len(pieces) > 2:
        pairs = (left + right for left, right in pairwise(pieces))
        candidates = [
            (ranks[pair], i, pair) for i, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return None
        _, i, merged = min(candidates)
        pieces[i : i + 2] = [merged]
    return pieces if len(pieces) == 2 else None


def _large_literal(value: list | dict, schema: str) -> Column:
    """Build a large literal by sending the JVM one JSON string for the optimizer to parse."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _merge_best_pairs(pieces: Column, ranks: Column, min_rank: Column) -> Column:
    """Merge all pairs ranked `min_rank` in one pass, so that long words need fewer iterations."""
    token_id = shiftright(min_rank, 1)

    def apply_merges(selected_ranks: Column) -> Column:
        def replace_piece(piece: Column, i: Column) -> Column:
            is_consumed = get(selected_ranks, i - 1) == min_rank
            return (
                when(selected_ranks[i] == min_rank, token_id)
                .when(is_consumed, -1)
                .otherwise(piece)
            )

        return array_remove(transform(pieces, replace_piece), -1)

    # Resolve overlapping pairs, as in "aaa", from left to right.
    mask = array_join(
        transform(ranks, lambda rank: when(rank == min_rank, "+")), "", "-"
    )
    disjoint_mask = split(replace(mask, lit("++"), lit("+-")), "")
    disjoint_ranks = transform(disjoint_mask, lambda flag: when(flag == "+", min_rank))
    return let(when(min_rank % 2 == 1, disjoint_ranks).otherwise(ranks), apply_merges)


def _get_frequent_words(texts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent words, using a count histogram for the cutoff."""
    word_levels_df = materialize(
        map_batches(texts_df, _count_words, "word string, count long")
        .groupBy("word")
        .agg(floor(8 * log2(F.sum("count"))).alias("level"))
    )
    total_words, cutoff_level = 0, -1
    for level, num_words in sorted(
        word_levels_df.groupBy("level").count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words > limit:
            cutoff_level = level
            break
    # The data is small but CPU-intensive to encode, so repartition it across all cores.
    num_partitions = texts_df.sparkSession.sparkContext.defaultParallelism
    return word_levels_df.filter(col("level") > cutoff_level).repartition(
        num_partitions
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BYTES_PER_BATCH):
        words, counts = pc.value_counts(pretokenize(batch["text"])[0]).flatten()
        word_counts = pa.record_batch(
            {"word": words.cast(pa.string()), "count": counts}
        )
        yield word_counts.filter(
            pc.less_equal(pc.binary_length(words), _MAX_TABLE_WORD_BYTES)
        )


def _write_word_table(encoded_words_df: DataFrame) -> str:
    """Write each `word` and its `ids` to a single file sorted by hash, and return its path."""
    hashed_df = encoded_words_df.withColumn("hash", xxhash64("word"))
    (table_file,) = materialize(
        hashed_df.coalesce(1).sortWithinPartitions("hash")
    ).inputFiles()
    return table_file


class _WordTable:
    """Frequent-word lookup table. Binary search on sorted hashes avoids a per-task index build."""

    def __init__(self, path: str):
        def read_column(name: str, data_type: pa.DataType) -> pa.Array:
            batches = pq.ParquetFile(path).iter_batches(
                columns=[name], use_threads=False
            )
            values = pa.chunked_array(
                [batch[name].cast(data_type) for batch in batches], data_type
            )
            return values.combine_chunks()

        self._ids = read_column("ids", pa.list_(pa.int32()))
        self._words = read_column("word", pa.binary())
        self._hashes = read_column("hash", pa.int64()).to_numpy()
        pa.default_memory_pool().release_unused()

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null unless it matches the first entry with its hash."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.binary())
        hashes = map(
            xxhash.xxh64_intdigest, np.asarray(distinct_words), repeat(_HASH_SEED)
        )
        positions = np.searchsorted(
            self._hashes, np.fromiter(hashes, np.uint64).view(np.int64)
        )
        indices = pa.array(positions, mask=positions == len(self._hashes))
        indices = pc.if_else(
            pc.equal(self._words.take(indices), distinct_words), indices, None
        )
        return self._ids.take(indices).take(dict_encoded.indices)


def _look_up_token_ids(docs: pa.RecordBatch, table: _WordTable) -> pa.RecordBatch:
    """Return each document's lookup misses (`rare`) and the `runs` of known ids around them."""
    words, doc_offsets = pretokenize(docs["text"])
    ids_per_word = table.ids_of(words)
    rare_indices = np.flatnonzero(ids_per_word.is_null())
    rare_offsets = np.searchsorted(rare_indices, doc_offsets).astype(np.int32)
    run_offsets = ids_per_word.offsets.take(
        np.sort(np.append(doc_offsets, rare_indices))
    )
    runs = pa.ListArray.from_arrays(run_offsets, ids_per_word.values)
    doc_run_offsets = rare_offsets + np.arange(len(doc_offsets), dtype=np.int32)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "runs": pa.ListArray.from_arrays(doc_run_offsets, runs),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.take(rare_indices).cast(pa.string())
            ),
        }
    )
