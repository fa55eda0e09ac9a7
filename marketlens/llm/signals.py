"""Counts and ratios that tell prose from junk, computed inside each row by built-in functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from marketlens.llm.expressions import WORD_PATTERN, let, text_or_empty, split_words

# A word is repeated if it lies in a window of this many words that the text holds more than once.
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"


def text_counts(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The `keep` columns and the counts of each whole `text`. A null text counts as empty.

    `n_words`; `word_chars`, the code points in words; `n_symbols`, those of `#*$%&|<>`; `n_lines`
    that have a word, and `n_dup_lines` of them that equal an earlier one; `n_repeat_words`;
    `n_capitals`; and `n_non_letters`, the digits, punctuation and symbols.
    """
    text, words, lines, rest = map(col, ("text", "words", "lines", "rest"))
    parts = docs.select(*keep, text_or_empty()).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            # One quick pass removes most characters, so that three slow ones have little to do.
            "rest": regexp_replace(text, "[a-z ]+", ""),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(rest, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(rest, lit(_UPPERCASE_PATTERN)),
        "n_non_letters": regexp_count(rest, lit(_NON_LETTER_PATTERN)),
    }
    return parts.select(
        *keep, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def text_ratios() -> dict[str, Column]:
    """Ratios of the `text_counts` that do not depend on length. Each is 0 for an empty text."""

    def per(part: str, whole: str) -> Column:
        return col(part) / greatest(whole, lit(1))

    return {
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "non_letter_share": per("n_non_letters", "word_chars"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Hashes clear the many texts without a repeat. In the others, the windows' words decide."""
    hashes = _sliding_windows(words, REPEAT_WINDOW, lambda a, b: F.hash(a, b))
    all_differ = let(hashes, lambda each: size(array_distinct(each)) == size(each))
    windows = _sliding_windows(words, REPEAT_WINDOW, lambda a, b: concat_ws(" ", a, b))
    return when(all_differ, 0).otherwise(let(windows, _count_words_in_repeats))


def _sliding_windows(
    words: Column, width: int, join: Callable[[Column, Column], Column]
) -> Column:
    """Every window of `width` words, a power of two, as the `join` of its two halves."""

    def doubled(halves: Column) -> Column:
        count = greatest(size(halves) - width // 2, lit(0))
        return zip_with(
            F.slice(halves, 1, count), F.slice(halves, width // 2 + 1, count), join
        )

    return (
        words if width == 1 else let(_sliding_windows(words, width // 2, join), doubled)
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the start of the next one, and at most its own.
        added = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, words: total + words)

    placed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    return when(all_differ, 0).otherwise(
        let(let(sort_array(placed), repeated_starts), covered)
    )
