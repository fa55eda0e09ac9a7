"""Quality rules whose thresholds adapt to each language and source.

Typical values vary by group: text that is normal in a programming forum is low quality in a
newspaper, and words are longer in German than in English. Each ratio therefore gets a quantile
sketch per group, and a document fails a rule when it is an outlier relative to its group's
interquartile range (IQR). A quantile cutoff would instead reject a fixed fraction of even a clean
source. Only built-in functions run on the executors, and no text is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    struct,
    transform,
    when,
)

from marketlens.llm import sketches
from marketlens.llm.signals import text_counts, text_ratios
from marketlens.operators.joins import skew_join
from marketlens.operators.reshape import unpivot
from marketlens.workspace import materialize

# Thresholds for the base rules, which apply to every group.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


class QualityRule(NamedTuple):
    """An outlier rule for one of the `text_ratios`.

    Most documents have no symbols or repetition at all, so the IQR can be zero. `least_spread` sets
    a lower bound on it.
    """

    ratio: str
    least_spread: float
    can_be_too_low: bool = False


QUALITY_RULES = (
    QualityRule("word_length", 1.0, can_be_too_low=True),
    QualityRule("symbols_per_word", 0.05),
    QualityRule("duplicate_line_share", 0.2),
    QualityRule("capital_share", 0.08),
    QualityRule("non_letter_share", 0.08),
)


def apply_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    tolerance: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return `doc_id`, the `text_counts` and the rule results for each input row.

    `base_failed` is true if the text is too short (including null or empty) or too repetitive.
    `failed_rules` lists the ratios that are more than `tolerance` IQRs beyond their group's
    quartiles, and `kept` is true if no rule failed. A value exactly at a threshold passes.

    Thresholds are learned from all documents that pass the base rules. A group with fewer than
    `min_documents` of them falls back to a coarser group by dropping the last of `group_cols`, and
    so on up to the whole corpus. Null is a valid group key. Duplicate rows are counted separately,
    and other columns are ignored.
    """
    group = array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    counts = materialize(
        text_counts(
            docs.select("doc_id", "text", group.alias("group")), ["doc_id", "group"]
        )
    ).withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)

    ratio_sketches = materialize(
        sketch_ratios(counts.filter(~col("base_failed")), rules)
    )
    bounds = materialize(
        compute_thresholds(ratio_sketches, rules, tolerance, min_documents)
    )
    ratios = text_ratios()
    failed_rules = array_compact(
        array(
            *(when(_is_out_of_bounds(ratios[name], name), name) for name, *_ in rules)
        )
    )
    return skew_join(counts, bounds, "group", "doc_id").select(
        *(name for name in counts.columns if name != "group"),
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def sketch_ratios(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per `group` and `ratio`. Results can be unioned across crawls."""
    ratios = text_ratios()
    templates = ({"ratio": rule.ratio, "value": ratios[rule.ratio]} for rule in rules)
    return sketches.sketch(
        unpivot(counts, templates, ["group"]), ["group", "ratio"], "value"
    )


def compute_thresholds(
    ratio_sketches: DataFrame,
    rules: Sequence[QualityRule],
    tolerance: float,
    min_documents: int,
) -> DataFrame:
    """Return each group's `bounds` (`low` and `high` per ratio) and the `scope` they came from."""
    group, depth = col("group"), size("scope")
    scopes = explode(
        transform(
            sequence(lit(0), size(group)), lambda n_keys: F.slice(group, 1, n_keys)
        )
    )
    merged = sketches.merge(
        ratio_sketches.withColumn("scope", scopes), ["scope", "ratio"]
    )
    scope_bounds = materialize(
        sketches.estimate_quantiles(
            merged, ["scope", "ratio"], {"lower": 0.25, "upper": 0.75}
        )
        .filter((col("count") >= min_documents) | (depth == 0))
        .groupBy("scope")
        .agg(
            struct(*(_compute_rule_bounds(rule, tolerance) for rule in rules)).alias(
                "bounds"
            )
        )
    )
    return (
        ratio_sketches.select(group)
        .distinct()
        .withColumn("scope", scopes)
        .join(scope_bounds, "scope")
        .groupBy(group)
        .agg(
            max_by("scope", depth).alias("scope"),
            max_by("bounds", depth).alias("bounds"),
        )
    )


def _compute_rule_bounds(rule: QualityRule, tolerance: float) -> Column:
    q1, q3 = col("lower"), col("upper")
    margin = tolerance * greatest(q3 - q1, lit(rule.least_spread))
    low = q1 - margin if rule.can_be_too_low else lit(0.0)
    bounds = struct(low.alias("low"), (q3 + margin).alias("high"))
    return F.max(when(col("ratio") == rule.ratio, bounds)).alias(rule.ratio)


def _is_out_of_bounds(value: Column, ratio_name: str) -> Column:
    bounds = col("bounds")[ratio_name]
    return ~value.between(bounds["low"], bounds["high"])
