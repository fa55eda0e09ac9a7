from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from marketlens.sources import store as store_module
from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.store import TableStore, WriteConflictError
from tests.support import create_df, collect_rows

SCHEMA = "id long, name string"


@pytest.fixture
def pets(spark, store):
    """Create the pets table and return a factory for DataFrames with its schema."""
    store.create("pets", StructType.fromDDL(SCHEMA), "id")
    return lambda *rows: create_df(spark, SCHEMA, rows)


def test_new_table_is_empty_with_declared_schema(store, pets):
    assert store.names() == ["pets"]
    assert store["pets"].dtypes == [("id", "bigint"), ("name", "string")]
    assert store["pets"].count() == 0


def test_rejects_invalid_operations(store, pets):
    with pytest.raises(KeyError):
        store.read("toys")
    with pytest.raises(ValueError):
        store.create("pets", StructType.fromDDL("id string"))
    with pytest.raises(ValueError):
        store.append("pets", pets(), "../elsewhere")


def test_append_is_idempotent_per_batch(store, pets):
    for batch_id, row in (("a", (1, "x")), ("b", (2, "y")), ("a", (1, "x"))):
        store.append("pets", pets(row), batch_id)
    assert collect_rows(store["pets"]) == [(1, "x"), (2, "y")]
    assert collect_rows(store.read("pets", before="b")) == [(1, "x")]
    assert collect_rows(store.read_batch("pets", "b")) == [(2, "y")]


def test_failed_write_is_not_committed_and_can_be_retried(spark, store, pets):
    failing_col = (
        when(col("id") == 3, raise_error("disk lost")).otherwise("x").alias("name")
    )
    with pytest.raises(Exception, match="disk lost"):
        store.append(
            "pets", spark.range(0, 4, numPartitions=4).select("id", failing_col), "a"
        )
    assert not store.has_batch("pets", "a") and store["pets"].count() == 0
    store.append("pets", pets((1, "x")), "a")
    assert collect_rows(store["pets"]) == [(1, "x")]


def test_failed_audit_preserves_existing_data(store, pets):
    def fail_audit(staged_df):
        raise ValueError(collect_rows(staged_df))

    store.replace("pets", pets((1, "old")))
    with pytest.raises(ValueError, match="new"):
        store.replace("pets", pets((1, "new")), audit=fail_audit)
    assert collect_rows(store["pets"]) == [(1, "old")]
    assert len(store.unused_folders("pets")) == 1


def test_reader_snapshot_is_isolated_from_replace(store, pets):
    store.replace("pets", pets((1, "old")))
    snapshot = store["pets"]
    store.replace("pets", pets((2, "new")))
    assert (collect_rows(snapshot), collect_rows(store["pets"])) == (
        [(1, "old")],
        [(2, "new")],
    )


@pytest.mark.parametrize("compact_after", [2, 50])
def test_upsert_keeps_latest_record_per_key(spark, store, pets, compact_after):
    store = TableStore(spark, store.root, compact_after)
    store.append("pets", pets((1, "a"), (2, "a"), (4, "a")), "first")
    store.upsert("pets", pets((2, "b"), (3, "b"), (4, "b")), "second")
    store.upsert("pets", pets((3, None), (4, "c")), "third")
    store.upsert("pets", pets((3, "b")), "second")
    assert collect_rows(store["pets"]) == [(1, "a"), (2, "b"), (3, None), (4, "c")]
    assert collect_rows(store.read("pets", before="third"))[2:] == [(3, "b"), (4, "b")]
    assert len(store.unused_folders("pets")) == (3 if compact_after == 2 else 0)


def test_seed_skips_already_written_table(store, pets):
    store.seed("pets", pets((1, "first")), "id")
    store.seed("pets", pets((2, "second")), "id")
    assert collect_rows(store["pets"]) == [(1, "first")]


def test_registered_views_can_be_queried_with_sql(spark, store, pets):
    store.append("pets", pets((1, "x")), "a")
    store.register_views()
    assert collect_rows(spark.sql("SELECT name FROM pets WHERE id = 1")) == [("x",)]


def test_only_one_concurrent_writer_creates_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        futures = [pool.submit(fs.write_text, "marker", str(i)) for i in range(8)]
    error_types = [type(future.exception()) for future in futures]
    assert error_types.count(FileExistsError) == 7
    assert error_types[int(fs.read_text("marker"))] is type(None)


def test_concurrent_writers_do_not_duplicate_or_lose_rows(spark, store, pets):
    other_store = TableStore(spark, store.root)

    def make_concurrent_append(row, batch_id):
        return lambda _: other_store.append("pets", pets(row), batch_id)

    store.append(
        "pets", pets((1, "x")), "same", audit=make_concurrent_append((1, "x"), "same")
    )
    with pytest.raises(WriteConflictError, match="faster"):
        store.append(
            "pets",
            pets((3, "z")),
            "slower",
            audit=make_concurrent_append((2, "y"), "faster"),
        )
    assert collect_rows(store["pets"], "id") == [(1,), (2,)]
    with pytest.raises(WriteConflictError):
        store.append("pets", pets((3, "z")), "slower", since=1)
    store.append(
        "pets", pets((3, "z")), "slower", audit=lambda _: other_store.compact("pets")
    )
    assert collect_rows(other_store["pets"], "id") == [(1,), (2,), (3,)]


def test_compaction_fails_on_concurrent_append(spark, store, pets, monkeypatch):
    store.append("pets", pets((1, "x")), "a")
    original_read = store.read

    def read_with_concurrent_append(name):
        snapshot = original_read(name)
        TableStore(spark, store.root).append(name, pets((2, "y")), "b")
        return snapshot

    monkeypatch.setattr(store, "read", read_with_concurrent_append)
    with pytest.raises(WriteConflictError):
        store.compact("pets")
    assert collect_rows(original_read("pets"), "id") == [(1,), (2,)]


def test_reads_commit_log_across_pages(spark, store, pets, monkeypatch):
    monkeypatch.setattr(store_module, "_COMMITS_PER_PAGE", 3)
    for i in range(7):
        store.append("pets", pets((i, "x")), f"batch{i}")
        assert TableStore(spark, store.root).version("pets") == i + 1
    assert TableStore(spark, store.root)["pets"].count() == 7
