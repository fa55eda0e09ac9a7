"""The standing report over stored tables: tracking audit, catalog scoring and city cuts."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.parallel import run_together
from marketlens.plans import (
    catalog,
    consistency,
    duplicates,
    liquidity,
    moderation,
    segments,
    tracking,
)
from marketlens.sources.schema import COMPLAINTS, WAREHOUSE_TABLES, Table
from marketlens.sources.store import TableStore, open_store
from marketlens.sources.tables import Source, read_table

Query = Callable[[SparkSession, Source], DataFrame]

_SECTIONS = (
    tracking.event_coverage,
    tracking.tracking_gaps,
    consistency.consistency_audit,
    catalog.listing_quality_score,
    duplicates.duplicate_clusters,
    moderation.moderation_backlog,
    liquidity.city_liquidity,
    liquidity.dead_share,
    segments.city_category_liquidity,
)

HEADLINES_SQL = """
SELECT 'tracking' AS section, 'events' AS metric, coalesce(sum(records), 0) AS value FROM {coverage}
UNION ALL SELECT 'tracking', 'event_types', count(event_type) FROM {coverage}
UNION ALL SELECT 'tracking', 'unregistered_users', violations FROM {audit}
    WHERE check_name = 'user_without_registration_event'
UNION ALL SELECT 'catalog', 'listings', count(*) FROM listings
UNION ALL SELECT 'catalog', 'inactive_listings', listings FROM {problems} WHERE problem = 'inactive'
UNION ALL SELECT 'catalog', 'copies', listings FROM {problems} WHERE problem = 'duplicate'
UNION ALL SELECT 'catalog', 'open_complaint_listings', listings FROM {problems}
    WHERE problem = 'open_complaint'
UNION ALL SELECT 'cities', 'cities_with_listings', count_if(listings > 0) FROM {cities}
UNION ALL SELECT 'cities', 'cities_with_deals', count_if(deals > 0) FROM {cities}
"""


def stored_sql_report(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store the eleven tables unchanged, write the report from them, and return its headlines."""
    tables = open_store(spark, store)

    def keep(table: Table) -> None:
        tables.create(table.name, table.struct, table.key)
        tables.replace(table.name, read_table(spark, source, table))

    run_together(spark, (partial(keep, table) for table in WAREHOUSE_TABLES))
    return write_report(tables, open_store(spark, output))


def write_report(tables: TableStore, output: TableStore) -> DataFrame:
    """Write the eleven sections to `output`, and return nine headline figures taken from them.

    The stored tables stay available to `spark.sql` by name, for follow-up questions.
    """
    spark = tables.spark
    tables.register_views()
    views = {table.name: spark.table(table.name) for table in WAREHOUSE_TABLES}
    write_sections(_SECTIONS, views, output)

    # Two sections follow from the written scores, which spares grouping all titles again.
    scores = output.read("listing_quality_score")
    copies = scores.withColumnRenamed("duplicate", "is_copy")
    complaints = views[COMPLAINTS.name]
    output.replace(
        "complaints_by_duplicate", moderation.complaint_rates(copies, complaints)
    )
    output.replace("catalog_problem_summary", catalog.summarize_problems(scores))
    return spark.sql(
        HEADLINES_SQL,
        coverage=output.read("event_coverage"),
        audit=output.read("consistency_audit"),
        problems=output.read("catalog_problem_summary"),
        cities=output.read("city_liquidity"),
    )


def write_sections(
    queries: Iterable[Query], source: Source, output: TableStore
) -> None:
    """Run queries side by side. Each result replaces the table of its query's name."""

    def write(query: Query) -> None:
        output.replace(query.__name__, query(output.spark, source))

    run_together(output.spark, (partial(write, query) for query in queries))
