"""Conversion funnels over any ordered list of steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit

from marketlens.functions.numbers import percent
from marketlens.operators.reshape import unpivot


def flag_steps(
    df: DataFrame,
    events: DataFrame,
    join_key: str,
    event_type_col: str,
    steps: Sequence[str],
) -> DataFrame:
    """Add one column per step: 1 if the row has a matching event of that type, otherwise 0."""
    event_type = col(event_type_col)
    step_flags = (
        events.filter(event_type.isin(*steps))
        .groupBy(join_key)
        .agg(*(F.max((event_type == step).cast("int")).alias(step) for step in steps))
    )
    return df.join(step_flags, join_key, "left").fillna(0, list(steps))


def funnel_steps(
    counts: DataFrame, steps: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot step counts into one row per step, with conversion rates.

    `step_pct` compares a step's `units` with the previous step and `overall_pct` with the first.
    """
    previous_steps = [lit(None), *steps]
    rows = (
        {
            "step_no": index + 1,
            "step": step,
            "units": col(step),
            "step_pct": percent(step, previous_steps[index]),
            "overall_pct": percent(step, steps[0]),
        }
        for index, step in enumerate(steps)
    )
    return unpivot(counts, rows, keep=group_cols)


def funnel_losses(
    counts: DataFrame, steps: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the drop-off at each step after the first and flag the largest, including ties."""
    transitions = [
        (col(entered), col(reached)) for entered, reached in zip(steps, steps[1:])
    ]
    max_drop_off = array_max(
        array(*(entered - reached for entered, reached in transitions))
    )
    rows = (
        {
            "step_no": step_no,
            "entered": entered,
            "reached": reached,
            "lost": entered - reached,
            "lost_pct": percent(entered - reached, entered),
            "is_worst": entered - reached == max_drop_off,
        }
        for step_no, (entered, reached) in enumerate(transitions, start=2)
    )
    return unpivot(counts, rows, keep=group_cols)
