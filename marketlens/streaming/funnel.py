"""Onboarding funnel metrics, updated incrementally from the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct
from pyspark.sql.types import StructType

from marketlens.functions.numbers import percent, total
from marketlens.operators.reshape import union_by_name, sum_by_key
from marketlens.plans.rules import ONBOARDING_STEPS, STEP_COUNTS
from marketlens.sources.schema import EVENTS, USERS
from marketlens.sources.store import TableStore, open_store
from marketlens.sources.tables import Source, read_table
from marketlens.streaming.job import StreamJob, cached

FUNNEL_TABLE = "live_onboarding_funnel"
_FUNNEL_SCHEMA = (
    "country string, registered_users long, profile_users long, discount_users long, "
    "completed_users long"
)


class OnboardingFunnelJob(StreamJob):
    """Increments each country's stored counts as users reach a funnel step for the first time.

    The state holds one row per user with their country and event counts. The users table is read
    only once, on the first run. Each micro-batch contains both the running totals and its own
    events, so their difference shows which steps a user had already reached. Unlike
    `dropDuplicates`, this uses partial aggregation, so a very active user does not cause task skew.
    """

    name = "onboarding_funnel"
    inputs = (EVENTS,)

    def __init__(self, store: TableStore, users: DataFrame):
        super().__init__(store)
        self._countries = users.select("user_id", struct("country").alias("home"))
        store.create(FUNNEL_TABLE, StructType.fromDDL(_FUNNEL_SCHEMA))

    def transform(self, events: DataFrame) -> DataFrame:
        event_type = col("event_type")
        step_events = events.filter(
            col("user_id").isNotNull() & event_type.isin(*ONBOARDING_STEPS)
        ).select(
            "user_id",
            *(
                (event_type == step).cast("long").alias(step)
                for step in ONBOARDING_STEPS
            ),
        )
        user_totals = (
            union_by_name([self.initial_state(lambda: self._countries), step_events])
            .groupBy("user_id")
            .agg(
                F.max("home").alias("home"),
                *(total(step).alias(f"{step}_total") for step in ONBOARDING_STEPS),
            )
        )
        return union_by_name([user_totals, step_events])

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        running_totals = {step: total(f"{step}_total") for step in ONBOARDING_STEPS}
        reached = {name: running_totals[step] > 0 for step, name in STEP_COUNTS.items()}
        reached_before = {
            name: running_totals[step] > total(step)
            for step, name in STEP_COUNTS.items()
        }
        reached["completed_users"] = least(*reached.values())
        reached_before["completed_users"] = least(*reached_before.values())
        new_step_flags = rows.groupBy("user_id").agg(
            F.max("home").alias("home"),
            *((reached[name] & ~reached_before[name]).alias(name) for name in reached),
        )
        progressed_users = new_step_flags.filter(
            col("home").isNotNull() & greatest(*reached)
        )
        with cached(progressed_users.select("home.country", *reached)) as users:
            increments = sum_by_key("country", users)
            self.store.replace(
                FUNNEL_TABLE,
                sum_by_key("country", self.store.read(FUNNEL_TABLE), increments),
                batch,
            )

    def result(self) -> DataFrame:
        return self.store.read(FUNNEL_TABLE).withColumn(
            "end_to_end_pct", percent("discount_users", "registered_users")
        )


def stream_onboarding_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the clickstream through the funnel job and return the final counts per country."""
    return OnboardingFunnelJob(
        open_store(spark), read_table(spark, source, USERS)
    ).replay(source)
