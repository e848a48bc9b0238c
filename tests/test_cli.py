import pytest

from tabseries.cli import main
from tabseries.plans.catalog import JOBS
from tabseries.plans.coins import loading_sql
from tabseries.store.prices import MONTHLY_AGGREGATE_COLUMNS, MONTH_KEY, PriceStore
from tests.awkward_tables import payload
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines if not line.startswith(" ")] == list(
        JOBS
    )


def test_run_passes_options_and_writes_result(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    command = [
        "run",
        "prize_top_countries",
        "--data",
        small_dir,
        "--result",
        result_path,
    ]
    assert main([*command, "--set", "top=3"]) == 0
    assert spark.read.parquet(result_path).count() == 3


def test_run_rejects_unknown_option(small_dir, capsys):
    assert (
        main(["run", "prize_top_countries", "--data", small_dir, "--set", "bottom=3"])
        == 1
    )
    assert "no option bottom" in capsys.readouterr().err


@pytest.mark.parametrize("load", ["ingest", "follow"])
def test_bootstraps_store_and_loads_snapshots(spark, small_dir, tmp_path, load):
    store_args = ["--store", str(tmp_path)]
    assert (
        main(["bootstrap", *store_args, "--history", f"{small_dir}/coin_data.parquet"])
        == 0
    )
    assert (
        main([load, *store_args, "--snapshots", f"{small_dir}/coin_snapshots.parquet"])
        == 0
    )
    monthly_df = (
        PriceStore(spark, str(tmp_path))
        .months()
        .select(*MONTH_KEY, *MONTHLY_AGGREGATE_COLUMNS)
    )
    assert_matches_sql(monthly_df, loading_sql.COIN_STREAM_INGEST, small_dir)


def test_backfill_from_download_directory(tmp_path, capsys):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "a_2020-01-02.json").write_text(payload("5"))
    command = [
        "backfill",
        "--store",
        str(tmp_path / "store"),
        "--downloads",
        str(download_dir),
    ]
    assert (
        main([*command, "--coins", "a", "--start", "2020-01-01", "--end", "2020-01-03"])
        == 0
    )
    assert capsys.readouterr().out == "failed: 2\nloaded: 1\n"


def test_follow_rejects_zero_files_per_batch(tmp_path, capsys):
    command = [
        "follow",
        "--store",
        str(tmp_path / "store"),
        "--downloads",
        str(tmp_path),
    ]
    assert main([*command, "--files-per-batch", "0"]) == 1
    assert "at least 1" in capsys.readouterr().err


def test_query_returns_data_streamed_from_download_directory(tmp_path, capsys):
    download_dir = tmp_path / "downloads"
    store_args = ["--store", str(tmp_path / "store")]
    download_dir.mkdir()
    (download_dir / "a_2020-01-02.json").write_text(payload("5"))
    assert main(["follow", *store_args, "--downloads", str(download_dir)]) == 0
    assert capsys.readouterr().out == "inserted: 1\n"
    assert main(["query", *store_args, "SELECT max_price FROM coin_monthly"]) == 0
    assert "5.00000000" in capsys.readouterr().out
