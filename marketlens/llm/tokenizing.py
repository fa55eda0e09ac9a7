"""Tokenize text with a byte-level tokenizer from the `tokenizers` library.

These tokenizers never merge across word boundaries, so texts are pre-tokenized into words at the
byte level and each distinct word is encoded once per task instead of once per occurrence.
"""

import json
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketlens.llm.expressions import text_or_empty
from marketlens.llm.packing import pack
from marketlens.llm.tasks import map_batches, split_text_batches
from marketlens.llm.words import get_utf8_bytes, pretokenize

_BYTES_PER_BATCH = 4_100_000
_WORDS_PER_CALL = 2000
_MAX_CACHE_BYTES = 32_000_000

# Latin or Cyrillic words, which the pre-tokenizer regex leaves unsplit in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# Byte-level vocabularies map visible bytes to themselves and the rest to code points from U+0100.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full `text`, then `end_id` if given.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    Null text is treated as empty. Other columns are ignored. Only the driver needs access to
    `tokenizer_file`. With `packed`, ids are returned as binary (see `packing`), which is the
    fastest input format for `write_token_files`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_on_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not splits_on_words or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in split_text_batches(batches, _BYTES_PER_BATCH):
            encoder = encoder or _CachingWordEncoder(broadcast_json.value)
            ids = encoder.encode_texts(chunk["text"], end_id)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": pack(ids) if packed else ids}
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty())
    return map_batches(
        texts,
        tokenize_partition,
        f"doc_id {id_type}, ids {'binary' if packed else 'array<int>'}",
    )


class _CachingWordEncoder:
    """Tokenizer that caches token ids per word and clears the cache above `_MAX_CACHE_BYTES`."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode_texts(self, texts: pa.Array, end_id: int | None) -> pa.ListArray:
        words, word_offsets = pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[word_offsets]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode),
        ):
            new_words = words.take(indices)
            cache_indices[indices] = len(self._words) + np.arange(len(new_words))
            starts = range(0, len(new_words), _WORDS_PER_CALL)
            chunks = (new_words.slice(start, _WORDS_PER_CALL) for start in starts)
            self._ids = pa.concat_arrays([self._ids, *map(encode, chunks)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words that need no splitting by calling the model directly, which is 3x faster."""
        utf8_bytes, byte_offsets = get_utf8_bytes(words)
        byte_level_text = _BYTE_TO_UNICODE[utf8_bytes].tobytes().decode("utf-16-le")
        encode_word, tokens, offsets = self._tokenizer.model.tokenize, [], [0]
        for start, end in pairwise(byte_offsets.tolist()):
            tokens += encode_word(byte_level_text[start:end])
            offsets.append(len(tokens))
        ids = pa.array([token.id for token in tokens], pa.int32())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
