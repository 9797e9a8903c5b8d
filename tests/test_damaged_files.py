"""Tests for ragged CSV exports, recovery of rejected lines and partially written directories.

All input lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import csv

import pytest

from tests.awkward import make_enriched_line, write_tables
from tests.support import (
    assert_rows,
    query_duckdb,
    make_df,
    read_output_lines,
    write_lines,
)
from wardsight.plans import phases
from wardsight.plans.admissions import enrich_file
from wardsight.plans.detect import detect, summarize_outputs
from wardsight.plans.recovery import recover_lines
from wardsight.queries import enrichment, quality, sql
from wardsight.sources import readers
from wardsight.sources.tables import SCHEMAS, table_path

EXPORT_LINES = ["Name,Hospital,Fee", 'a, oak ,""']
MALFORMED_LINES = ["", "b,Oak", "NAME,again", "c", "d,Elm,1,2", 'e,"Elm, cut']


@pytest.mark.parametrize("bad_line", ["b,Elm,1,2", "b,Elm"])
def test_parse_failure_preserves_previous_output(spark, tmp_path, bad_line):
    enrich_file(
        spark, write_lines(tmp_path / "good.csv", EXPORT_LINES), f"{tmp_path}/out"
    )
    previous_output = read_output_lines(tmp_path / "out")
    malformed_path = write_lines(tmp_path / "bad.csv", [*EXPORT_LINES, bad_line])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        enrich_file(spark, malformed_path, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == previous_output != []


@pytest.mark.parametrize("short_rows", ["pad", "reject"])
def test_short_rows_are_padded_or_rejected(spark, tmp_path, short_rows):
    reports = {}
    enrich_file(
        spark,
        write_lines(tmp_path / "export.csv", EXPORT_LINES + MALFORMED_LINES),
        f"{tmp_path}/out",
        weights=make_df(spark, [("R", 0, 500)], SCHEMAS["region_weights"]),
        short_rows=short_rows,
        with_population=True,
        report=reports.__setitem__,
    )
    short_lines = {
        "b,Oak": "b,Oak,,Oak,R,500",
        "c": "c,,,,Unknown,",
        'e,"Elm, cut': 'e,"Elm, cut",,"Elm, Cut",R,500',
    }
    padded, rejected = (short_lines, {}) if short_rows == "pad" else ({}, short_lines)
    header = "Name,Hospital,Fee,hospital_cleaned,region,population"
    assert read_output_lines(tmp_path / "out") == [
        header,
        "a, oak ,,Oak,R,500",
        *padded.values(),
    ]
    expected_rejects = [
        ("d,Elm,1,2", "TOO_MANY_FIELDS"),
        *((line, "TOO_FEW_FIELDS") for line in rejected),
    ]
    assert_rows(
        readers.read_rejects(spark, f"{tmp_path}/out_rejected").drop("line_no"),
        expected_rejects,
    )
    counters = {
        "COMPLETE": 1,
        "PADDED": len(padded),
        "SKIPPED": 3,
        "SET_ASIDE": len(expected_rejects),
    }
    assert reports == {"ENRICHMENT": counters}


def test_ragged_export_matches_csv_module_and_fills_quotas(spark, sample_dir):
    parsed_lines = (
        (n, next(csv.reader([line])))
        for n, line in query_duckdb(sample_dir, "history_lines").values
    )
    expected = [
        (
            line_no,
            len(fields),
            *([*fields, *[""] * 9][index] or None for index in (5, 7, 9)),
        )
        for line_no, fields in parsed_lines
        if 0 < len(fields) <= 17 and fields[0].lower() != "patient_name"
    ]
    records = enrichment.enrich_ragged_export(spark, sample_dir)
    assert_rows(records.select(records.columns[:5]), expected)
    hospital_counts = (
        records.toPandas().groupby(["region", "population"]).hospital_cleaned.nunique()
    )
    populations = hospital_counts.index.get_level_values("population").to_numpy()
    assert (
        abs(hospital_counts - hospital_counts.sum() * populations / populations.sum())
        < 1
    ).all()


def test_regions_and_amounts_are_repaired_and_labelled(spark, tmp_path):
    def make_line(hospital, amount, region="North", admission_date="2024-01-05"):
        return (
            f"x,x,x,x,x,{admission_date},x,{hospital},x,{amount},x,x,x,x,x,h,{region}"
        )

    valid = [make_line("Oak", 10), make_line("oak ", 30), make_line("OAK", 7, "East")]
    valid += [
        make_line("Elm", 7, "West"),
        make_line("Elm", 7, '"A, B"'),
        make_line("", 7, "West"),
    ]
    truncated = 'x,x,x,x,x,2024-01-05,x,Oak,x,25,"5"" nail, r'
    unrecoverable = [make_line("Fir", 1, ""), make_line("", 1, "")]
    unrecoverable += [make_line("Oak", '"1,000"'), make_line("Oak", '"1,00.5"')]
    unrecoverable += [
        "x,x,x,x,x,2024-01-05,x,Oak,x,25",
        make_line("Oak", 1, "", "2024"),
    ]
    repairs = {
        make_line("oak", 20, " "): (make_line("oak", 20), False),
        make_line("Elm", 8, ""): (make_line("Elm", 8, '"A, B"'), True),
        make_line("Fir", '"12,345.60"'): (make_line("Fir", "12345.60"), True),
        make_line("Fir", '" -345,60"', "Far"): (
            make_line("Fir", "-345.60", "Far"),
            None,
        ),
        truncated: (f'{truncated}",,,,,,North', False),
    }
    history_path = write_lines(
        tmp_path / "lines.csv", [*valid, *unrecoverable, *repairs]
    )
    phases.build_baseline(spark, history_path, f"{tmp_path}/baseline")
    actual = recover_lines(
        spark, history_path, f"{tmp_path}/baseline", f"{tmp_path}/out"
    )

    expected = [(raw, *outcome) for raw, outcome in repairs.items()]
    expected += [(raw, None, None) for raw in unrecoverable]
    assert_rows(actual.select("raw_line", "repaired_line", "is_anomaly"), expected)
    assert read_output_lines(tmp_path / "out") == [
        repaired for repaired, _ in repairs.values()
    ]
    remaining_rejects = readers.read_rejects(spark, f"{tmp_path}/out_rejected")
    assert_rows(remaining_rejects.select("raw_line"), zip(unrecoverable))


def test_recovery_reports_every_rejected_history_line(spark, folder):
    actual = quality.recover_rejected_lines(spark, folder).toPandas()
    rejects = query_duckdb(folder, sql.checked_lines("history_lines")).dropna(
        subset="reason"
    )
    assert_rows(
        actual[["line_no", "reason"]].values, rejects[["line_no", "reason"]].values
    )
    assert actual.amount.notna().equals(actual.is_repaired)


def test_counts_match_labels_for_keys_with_line_breaks(spark, tmp_path):
    keys = [("So\ruth", "2024-01"), ("So\nuth", "2024-01"), ("North", "20\r\n4-01")]
    lines = [(line_no, make_enriched_line(*key, 5)) for line_no, key in enumerate(keys)]
    history_path = table_path(
        write_tables(tmp_path / "data", {"history_lines": lines}), "history_lines"
    )
    baseline, labels, counts = (
        f"{tmp_path}/{name}" for name in ("baseline", "labels", "counts")
    )
    run = detect(spark, history_path, baseline, history_path, labels, counts)
    assert (
        run.labels.counters["ZERO_STD_DEV"] == run.counts.counters["TOTAL_LINES"] == 3
    )
    assert_rows(
        summarize_outputs(spark, baseline, labels, counts),
        [(key[0], 1, 1, 1) for key in keys],
    )


def test_month_with_trailing_space_is_unmatched_only_after_baseline_reload(
    spark, tmp_path
):
    history_path = write_lines(
        tmp_path / "lines.csv", [make_enriched_line("North", "Jan 15 2024", 5)]
    )
    run = detect(
        spark, history_path, f"{tmp_path}/baseline", history_path, f"{tmp_path}/labels"
    )
    assert_rows(run.labels.rows.select("year_month"), [("Jan 15 ",)])
    standalone_run = phases.label_lines(
        spark, history_path, f"{tmp_path}/again", f"{tmp_path}/baseline"
    )
    assert standalone_run.counters["NO_BASELINE_FOUND"] == 1


@pytest.mark.parametrize(
    "pattern", ["torn/part-*", "t*", "*/part-*.csv", "torn/part-00000.csv"]
)
def test_rejects_glob_matching_uncommitted_output(spark, tmp_path, pattern):
    for name in ("part-00000.csv", "_temporary/0/part-00001.csv"):
        write_lines(tmp_path / "in" / "torn" / name, ["R,2024-01,1,9,true"])
    with pytest.raises(ValueError, match="did not finish"):
        phases.count_labels(spark, f"{tmp_path}/in/{pattern}", f"{tmp_path}/counts")
