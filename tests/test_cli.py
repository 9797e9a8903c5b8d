"""End-to-end CLI tests, from a raw CSV file to chart data. All records are synthetic."""

from __future__ import annotations

import pytest

from tests import awkward
from tests.support import read_output_lines, write_lines
from wardsight import cli
from wardsight.sources.tables import table_path


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def raw_files(tmp_path):
    header = "a,b,c,d,e,Date of Admission,g,Hospital,i,Billing Amount,k,l,m,n,o"
    rows = [
        f",,,,,2024-01-05,,oak clinique,,{amount},,,,,"
        for amount in (10, 10, 10, 10, 60)
    ]
    write_lines(tmp_path / "raw.csv", [header, *rows])
    write_lines(tmp_path / "weights.csv", ["region,ord,population", "Isle,0,10"])


def test_commands_run_end_to_end_from_raw_csv_to_charts(
    run, raw_files, tmp_path, caplog
):
    assert run("enrich @raw.csv @enriched --seed 7 --weights @weights.csv") == 0
    assert run("baseline @enriched @baseline --rejects @bad") == 0
    assert run("label @enriched @labels @baseline") == 0
    assert run("count @labels @counts") == 0
    assert run("charts @labels @charts") == 0

    assert read_output_lines(tmp_path / "baseline") == [
        "Isle,2024-01,20.000000,20.000000"
    ]
    assert len(read_output_lines(tmp_path / "bad")) == 1
    assert read_output_lines(tmp_path / "counts") == ["Isle\t1"]
    ranking = read_output_lines(tmp_path / "charts" / "ranking")
    assert ranking == ["region,anomaly_count,rank_no", "Isle,1,1"]
    assert "Isle gets 1 hospitals" in caplog.text
    assert "ANOMALIES=1" in caplog.text

    assert (
        run("detect @enriched @baseline @enriched @labels @counts --threshold 0.5") == 0
    )
    assert read_output_lines(tmp_path / "counts") == ["Isle\t5"]


def test_admissions_command_runs_pipeline_with_default_regions(
    run, raw_files, tmp_path
):
    assert run("admissions @raw.csv @out") == 0
    assert read_output_lines(tmp_path / "out" / "counts") == ["Casablanca-Settat\t1"]


def test_typed_tables_and_named_queries_are_stored_as_parquet(
    run, spark, tmp_path, awkward_dir
):
    billings_path = table_path(awkward_dir, "billings")
    assert run(f"score {billings_path} @labels") == 0
    assert run(f"dashboard {billings_path} @cube") == 0
    assert run(f"query region_quotas {awkward_dir} @quotas") == 0

    grand_total = (
        spark.read.parquet(f"{tmp_path}/cube").filter("rollup_mask = 15").first()
    )
    assert grand_total.n_rows == spark.read.parquet(f"{tmp_path}/labels").count()
    assert spark.read.parquet(f"{tmp_path}/quotas").count() == 4


def test_stream_ingests_each_file_exactly_once(run, spark, tmp_path, awkward_dir):
    for _ in range(2):
        assert (
            run(
                f"stream stream_feed_quality {awkward_dir} @feed @daily --batch-files 2"
            )
            == 0
        )
    daily_rows = spark.read.parquet(f"{tmp_path}/daily").collect()
    assert sum(row.n_lines for row in daily_rows) == len(
        awkward.tables()["incoming_lines"]
    )


def test_job_failure_and_usage_error_have_distinct_exit_codes(run, capsys):
    assert run("detect @missing @baseline @missing @labels") == 1
    assert "PHASE1 failed" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        run("detect @lines @baseline @lines")
