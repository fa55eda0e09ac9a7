import pytest

from marketlens.jobs.adhoc import StatementError, run_sql, split_statements
from marketlens.jobs.mirror import mirror_tables
from tests.support import collect_rows


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"""SELECT 'a;\';', "b;", `c;` -- d;'""" + "\nFROM t",
        r"/* e; /* f; */ g; */ SELECT r'h\', 'i'';'",
        "SELECT 1 - -1",
    ]
    assert (
        split_statements(";\n;".join(statements) + "; -- the end;\n/* ; */")
        == statements
    )
    with pytest.raises(StatementError, match="never closed"):
        split_statements("SELECT 1; /* SELECT 2")


def test_run_sql_returns_same_rows_from_directory_and_store(
    spark, marketplace, store, tmp_path
):
    input_dir = marketplace(deals=[{"deal_amount": 7}, {}, {"deal_amount": None}])
    mirror_tables(input_dir, store, "march")
    sql = "CREATE OR REPLACE TEMP VIEW big AS FROM DEALS |> WHERE deal_amount > 9; TABLE big"
    result_df = run_sql(spark, input_dir, sql, str(tmp_path / "out"))
    assert collect_rows(result_df, "deal_id") == [(2,)]
    assert collect_rows(run_sql(spark, store, sql)) == collect_rows(
        spark.read.parquet(f"{tmp_path}/out")
    )


def test_run_sql_reports_failing_statement_and_aborts(spark, marketplace, tmp_path):
    sql = "SELECT 1; SELECT colour FROM users; SELECT 3"
    with pytest.raises(
        StatementError, match="statement 2 failed:\nSELECT colour FROM users"
    ):
        run_sql(spark, marketplace(), sql, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
