"""Run ad hoc SQL against the tables of a source."""

import re
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.schema import TABLES
from marketlens.sources.store import TableStore
from marketlens.sources.tables import ColumnMappedSource, Source, read_raw
from marketlens.workspace import scratch_folder

# Example script: the share of each market's turnover that comes from repeat buyers.
REPEAT_BUYERS_SCRIPT = str(Path(__file__).with_name("scripts") / "repeat_buyers.sql")

# Semicolons inside raw or regular strings, quoted identifiers and comments do not end a statement.
_SQL_TOKEN_PATTERN = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*|\S""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


class StatementError(RuntimeError):
    """Raised when a SQL statement fails. The message includes the statement's number and text."""


def adhoc_sql_run(
    spark: SparkSession,
    source: Source,
    file: str = REPEAT_BUYERS_SCRIPT,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL file against the source tables and return the written result."""
    return run_sql(spark, source, Path(file).read_text(encoding="utf-8-sig"), output)


def run_sql(
    spark: SparkSession, source: Source, sql: str, output: str | None = None
) -> DataFrame:
    """Run statements in order, write the final result as Parquet and read it back.

    Source tables are registered as temp views with their original names and columns. The first
    failing statement raises `StatementError`. Views are evaluated lazily, so a data error surfaces
    in the statement that reads the view. `output` must not already exist.
    """
    statements = split_statements(sql)
    if not statements:
        raise ValueError("there is no statement to run")
    for name in _get_table_names(spark, source):
        if name.lower() in sql.lower():
            read_raw(spark, source, name).createOrReplaceTempView(f"`{name}`")
    output = output or scratch_folder(spark, "result")
    for number, statement in enumerate(statements, start=1):
        try:
            result = spark.sql(statement)
            if number == len(statements):
                result.write.parquet(output)
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(
                f"statement {number} failed:\n{statement}\n{error}"
            ) from error
    return spark.read.schema(result.schema).parquet(output)


def split_statements(sql: str) -> list[str]:
    """Split SQL on semicolons outside quotes and comments, skipping empty statements."""
    statements = []
    start = 0
    position = 0
    has_code = False
    while token := _SQL_TOKEN_PATTERN.search(sql, position):
        position = token.end()
        if token[0] == "/*":
            position = _find_comment_end(sql, token.start())
        elif token[0] == ";":
            statements += [sql[start : token.start()].strip()] if has_code else []
            start, has_code = position, False
        elif not token[0].startswith("--"):
            has_code = True
    return statements + ([sql[start:].strip()] if has_code else [])


def _find_comment_end(sql: str, start: int) -> int:
    """Return the end offset of a block comment. Spark SQL allows nested block comments."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(sql, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise StatementError(f"a comment is never closed:\n{sql[start:]}")


def _get_table_names(spark: SparkSession, source: Source) -> list[str]:
    if isinstance(source, ColumnMappedSource):
        return _get_table_names(spark, source.source)
    if isinstance(source, str | Path):
        names = HadoopFileSystem(spark, str(source)).list_names("")
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]
    if isinstance(source, TableStore):
        return source.names()
    return list(source if isinstance(source, dict) else TABLES)
