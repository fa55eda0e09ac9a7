import inspect

import pyarrow.parquet as pq
import pytest

from marketlens.cli import main
from marketlens.queries import QUERIES
from tests.builders import START, arrow_table
from tests.support import collect_rows


def test_list_describes_every_query(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    for name, query in QUERIES.items():
        assert name in stdout and inspect.getdoc(query).splitlines()[0] in stdout


def test_run_passes_parameters_and_writes_result(spark, marketplace, tmp_path):
    data_dir = marketplace(listings=[{}] * 3)
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "first_listings",
            "--input",
            data_dir,
            "--set",
            "count=2",
            "--output",
            output_dir,
        ]
    )
    assert collect_rows(spark.read.parquet(output_dir), "listing_id") == [(1,), (2,)]


def test_run_shows_top_rows_by_metric(spark, marketplace, capsys):
    data_dir = marketplace(listing_promotions=[{}], view_bookings=[{}])
    sort_args = ["--sort", "amount", "--descending", "--show", "1"]
    main(["run", "revenue_sources", "--input", data_dir, *sort_args])
    stdout = capsys.readouterr().out
    assert "promotion" in stdout and "booking_fee" not in stdout


def test_run_lists_valid_parameters_on_unknown_parameter(marketplace):
    with pytest.raises(SystemExit, match="delay_hours"):
        main(["run", "first_listings", "--input", marketplace(), "--set", "size=2"])


def test_run_parses_lists_and_reports_invalid_values(spark, marketplace, capsys):
    main(
        [
            "run",
            "two_proportion_ztest",
            "--input",
            marketplace(),
            "--set",
            "markets=UA,SK",
        ]
    )
    assert "rate_sk" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="like 400"):
        main(["run", "first_listings", "--input", marketplace(), "--set", "count=many"])


def test_bucketing_requires_persistent_metastore(spark, marketplace):
    with pytest.raises(SystemExit, match="catalogImplementation"):
        main(["bucket", "shop", "--input", marketplace(), "--buckets", "2"])


def test_compact_preserves_rows_and_lists_unused_directories(spark, store, capsys):
    store.seed("numbers", spark.range(2))
    store.append("numbers", spark.range(2, 3), "more")
    main(["compact", store.root, "numbers"])
    unused_dirs = capsys.readouterr().out.split()
    assert len(unused_dirs) == 2
    assert not any(
        directory in file
        for directory in unused_dirs
        for file in store["numbers"].inputFiles()
    )
    assert collect_rows(store["numbers"]) == [(0,), (1,), (2,)]


def test_streaming_output_can_be_queried(store, tmp_path, capsys):
    landing_dir = tmp_path / "inbox" / "clickstream_events"
    landing_dir.mkdir(parents=True)
    events = arrow_table("clickstream_events", [{"event_type": "app_opened"}])
    pq.write_table(events, landing_dir / "first.parquet")
    main(
        [
            "stream",
            "clickstream_ingest",
            "--inbox",
            str(landing_dir.parent),
            "--store",
            store.root,
        ]
    )
    main(["run", "event_type_inventory", "--input", store.root])
    assert "app_opened" in capsys.readouterr().out


def test_sql_accepts_inline_query_or_file(spark, marketplace, tmp_path, capsys):
    data_dir = marketplace(users=[{}] * 3)
    script = tmp_path / "count.sql"
    script.write_text(
        "-- How many; just that.\nSELECT count(*) AS people FROM users;\n"
    )
    main(
        [
            "sql",
            "--file",
            str(script),
            "--input",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [(3,)]
    main(["sql", "SELECT max(country) FROM users", "--input", data_dir])
    assert "UA" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="statement 1 failed"):
        main(["sql", "SELECT * FROM nowhere", "--input", data_dir])


def test_load_requires_renaming_mismatched_columns(store, tmp_path):
    events = arrow_table("clickstream_events", [{}]).rename_columns(
        {"event_ts": "timestamp"}
    )
    pq.write_table(events, tmp_path / "clickstream_events.parquet")
    load_args = [
        "load",
        "clickstream_events",
        "--input",
        str(tmp_path),
        "--store",
        store.root,
    ]
    with pytest.raises(SystemExit, match="lacks the required column event_ts"):
        main(load_args)
    main([*load_args, "--rename", "clickstream_events.timestamp=event_ts"])
    assert collect_rows(store["clickstream_events"], "event_ts") == [(START,)]
