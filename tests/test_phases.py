"""Test the three phases end to end on text files against hand-computed results.

All input lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import json

import pytest

from tests.awkward import make_enriched_line
from tests.support import assert_rows, make_df, read_output_lines, write_lines
from wardsight.functions.dates import year_month
from wardsight.operators import detection, parsing
from wardsight.plans import phases
from wardsight.plans.detect import PhaseFailed, detect, summarize_outputs
from wardsight.plans.publishing import publish_overridden_baseline
from wardsight.sources import readers, writers

AMOUNTS = {
    ("Coast", "2024-01"): [1, 2, 4],
    ("Fjäll", "2024-01"): [100] * 9 + [-100],
    ("Oasis", "2024-01"): [10] * 4 + [60],
    ("Oasis", "2024-02"): [500],
    ("South", "2024-01"): [7.5, 7.5],
}
INPUT_LINES = [
    make_enriched_line(region, f"{month}-15", amount)
    for (region, month), amounts in reversed(AMOUNTS.items())
    for amount in amounts
]
EXPECTED_BASELINE = [
    "Coast,2024-01,2.333333,1.247219",
    "Fjäll,2024-01,80.000000,60.000000",
    "Oasis,2024-01,20.000000,20.000000",
    "Oasis,2024-02,500.000000,0.000000",
    "South,2024-01,7.500000,0.000000",
]
EXPECTED_LABELS = [
    "Coast,2024-01,1.000000,-1.069045,false",
    "Coast,2024-01,2.000000,-0.267261,false",
    "Coast,2024-01,4.000000,1.336307,false",
    "Fjäll,2024-01,-100.000000,-3.000000,true",
    *["Fjäll,2024-01,100.000000,0.333333,false"] * 9,
    *["Oasis,2024-01,10.000000,-0.500000,false"] * 4,
    "Oasis,2024-01,60.000000,2.000000,true",
    "Oasis,2024-02,500.000000,0.000000,true",
    *["South,2024-01,7.500000,0.000000,true"] * 2,
]
EXPECTED_COUNTS = ["Fjäll\t1", "Oasis\t2", "South\t2"]


@pytest.fixture
def paths(tmp_path):
    """Return the path arguments for a full run that trains and scores on the same input."""
    source = write_lines(tmp_path / "lines.csv", INPUT_LINES)
    return [
        source,
        f"{tmp_path}/baseline",
        source,
        f"{tmp_path}/labels",
        f"{tmp_path}/counts",
    ]


def assert_outputs_complete(tmp_path):
    assert read_output_lines(tmp_path / "baseline") == EXPECTED_BASELINE
    assert sorted(read_output_lines(tmp_path / "labels")) == EXPECTED_LABELS
    assert read_output_lines(tmp_path / "counts") == EXPECTED_COUNTS


def list_part_files(folder):
    return {part.name for part in folder.glob("part-*")}


def test_full_run_writes_expected_output(spark, tmp_path, paths, either_limits):
    write_lines(tmp_path / "counts" / "part-stale", ["Stale\t9"])
    reported = {}
    run = detect(spark, *paths, report=reported.__setitem__)

    assert_outputs_complete(tmp_path)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert_rows(run.counts.rows, [("Fjäll", 1), ("Oasis", 2), ("South", 2)])
    nonzero = {
        phase: {k: n for k, n in counts.items() if n}
        for phase, counts in reported.items()
    }
    assert nonzero == {
        "PHASE1": {"TOTAL_LINES": 21},
        "PHASE2": {"TOTAL_LINES": 21, "ZERO_STD_DEV": 3, "ANOMALIES": 2},
        "PHASE3": {"TOTAL_LINES": 21},
    }


def test_invalid_lines_are_quarantined_with_first_reject_reason(spark, tmp_path):
    expected_reasons = {
        "": "MALFORMED_LINE",
        "," * 15: "MALFORMED_LINE",
        make_enriched_line("R", "2024-01-01", 1, first_field='"open'): "MALFORMED_LINE",
        make_enriched_line(" \t", "2024-01-01", "abc"): "INVALID_FIELDS",
        make_enriched_line("R", "2024-1", 1): "INVALID_FIELDS",
        make_enriched_line("R", "2024-01-01", '"1,000"'): "INVALID_BILLING_AMOUNT",
        make_enriched_line("R", "2024-01-01", "NaN"): "INVALID_BILLING_AMOUNT",
        make_enriched_line(
            "Region", "Date of Admission", "Amount"
        ): "INVALID_BILLING_AMOUNT",
    }
    valid_lines = [
        make_enriched_line(
            '"A, ""B"""', "\t01/15/2024", " 1e3", first_field='"a ""b"" c"'
        ),
        make_enriched_line("A|B", "2024-01", -5) + ",extra",
    ]
    source = write_lines(tmp_path / "lines.csv", [*expected_reasons, *valid_lines])
    result = phases.build_baseline(spark, source, f"{tmp_path}/out")

    rejects = [
        json.loads(line) for line in read_output_lines(tmp_path / "out_rejected")
    ]
    assert {
        reject["raw_line"]: reject["reason"] for reject in rejects
    } == expected_reasons
    assert list(result.counters.values()) == [10, 3, 2, 3]
    expected = [('A, "B"', "01/15/2", 1000.0, 0.0), ("A|B", "2024-01", -5.0, 0.0)]
    assert_rows(result.rows, expected)
    assert_rows(readers.read_baseline(spark, f"{tmp_path}/out"), expected)


def test_labelling_uses_unrounded_scores_and_exact_join_keys(spark, tmp_path):
    cases = [("Oasis", "01", -20), ("Oasis", "01", 59.999999), ("Oasis", "02", 9999)]
    cases += [("Oasis", "03", 1), ("oasis", "01", 1), ("Void", "01", 1)]
    lines = [
        make_enriched_line(region, f"2024-{month}-01", amount)
        for region, month, amount in cases
    ]
    baseline_path = write_lines(
        tmp_path / "baseline.csv", [*EXPECTED_BASELINE, "Void,2024-01,NaN,NaN"]
    )
    source = write_lines(tmp_path / "new.csv", lines)
    result = phases.label_lines(spark, source, f"{tmp_path}/labels", baseline_path)

    assert read_output_lines(tmp_path / "labels") == [
        "Oasis,2024-01,-20.000000,-2.000000,true",
        "Oasis,2024-01,59.999999,2.000000,false",
        "Oasis,2024-02,9999.000000,0.000000,true",
        "Void,2024-01,1.000000,NaN,false",
    ]
    assert result.counters["NO_BASELINE_FOUND"] == 2


def test_count_labels_ignores_non_true_flags_and_rejects_only_short_lines(
    spark, tmp_path
):
    write_lines(tmp_path / "in" / "a", ["A,m,?,?,TRUE", "A,m,1,1,yes", "A,m,1,true"])
    write_lines(
        tmp_path / "in" / "b",
        [" ,m,1,1, true\t", '"A\tB",m,1,1,true,x', "B,m,1,9,false"],
    )
    result = phases.count_labels(spark, f"{tmp_path}/in", f"{tmp_path}/counts")

    assert read_output_lines(tmp_path / "counts") == ["\t1", "A\t1", '"A\tB"\t1']
    assert_rows(result.rows, [("", 1), ("A", 1), ("A\tB", 1)])
    assert result.counters == {"TOTAL_LINES": 6, "MALFORMED_LINE": 1}
    rejects_df = readers.read_rejects(spark, f"{tmp_path}/counts_rejected")
    assert_rows(rejects_df, [(None, "A,m,1,true", "MALFORMED_LINE")])


def test_special_character_keys_round_trip_through_baseline_and_count_files(
    spark, tmp_path
):
    keys = [
        "#x",
        "a\x00b",
        "a\tb",
        "a\r\nb",
        "a\rb",
        '"',
        '\\"',
        "\\",
        "x ",
        "null",
        "😀",
        "\u2028",
    ]
    schema = "region string, year_month string, mean double, stddev double, anomaly_count bigint"
    df = make_df(
        spark, [(key, key, -1e20, float("inf"), 2**40) for key in keys], schema
    )
    writers.write_baseline(df, f"{tmp_path}/baseline")
    writers.write_counts(df, f"{tmp_path}/counts")

    baseline_df = readers.read_written_baseline(spark, f"{tmp_path}/baseline")
    assert_rows(baseline_df, df.drop("anomaly_count").collect())
    assert_rows(
        readers.read_counts(spark, f"{tmp_path}/counts"), [(key, 2**40) for key in keys]
    )


def test_later_baseline_lines_and_files_override_earlier_ones(spark, tmp_path):
    write_lines(tmp_path / "kept" / "1.csv", ["A,m,1,1", "B,m,1,1", "B,m,2,2"])
    write_lines(
        tmp_path / "kept" / "2.csv", [*(f"A,m,{n},3" for n in range(500)), "B,m,9"]
    )
    baseline_df = readers.read_baseline(spark, f"{tmp_path}/kept")
    assert_rows(baseline_df, [("A", "m", 499.0, 3.0), ("B", "m", 2.0, 2.0)])


def test_malformed_baseline_fails_even_if_only_keys_are_selected(spark, tmp_path):
    path = write_lines(tmp_path / "kept.csv", ["A,m,x,1", "A,m,1,1"])
    with pytest.raises(Exception, match="not a number: A,m,x,1"):
        readers.read_baseline(spark, path).select("region").collect()


def test_scores_with_supplied_baseline_but_writes_computed_baseline(
    spark, tmp_path, paths
):
    supplied_path = write_lines(tmp_path / "kept.csv", ["Coast,2024-01,0,1"])
    detect(spark, *paths, supplied_path)
    assert read_output_lines(tmp_path / "baseline") == EXPECTED_BASELINE
    assert read_output_lines(tmp_path / "counts") == ["Coast\t2"]
    assert (tmp_path / "kept.csv").read_text() == "Coast,2024-01,0,1\n"


@pytest.mark.parametrize("content", [None, ["region,year_month,mean,stddev"]])
def test_failed_phase_aborts_run_and_preserves_existing_labels(
    spark, tmp_path, paths, content
):
    write_lines(tmp_path / "labels" / "part-0", ["older"])
    if content:
        write_lines(tmp_path / "kept.csv", content)
    with pytest.raises(PhaseFailed, match="PHASE2"):
        detect(spark, *paths, f"{tmp_path}/kept.csv")
    assert read_output_lines(tmp_path / "labels") == ["older"]
    assert not (tmp_path / "counts").exists()


def test_resume_reruns_only_incomplete_or_stale_phases(spark, tmp_path, paths):
    assert detect(spark, *paths[:4], resume=True).counts is None
    assert not (tmp_path / "counts").exists()
    initial_baseline_files = list_part_files(tmp_path / "baseline")
    partial_labels_df = make_df(spark, [("Torn,2024-01,1,9,true",)], "line string")
    partial_labels_df.write.mode("overwrite").text(paths[3])

    run = detect(spark, *paths, resume=True)
    assert list_part_files(tmp_path / "baseline") == initial_baseline_files
    assert run.baseline.counters["TOTAL_LINES"] == 21
    assert_outputs_complete(tmp_path)
    expected = [
        ("Coast", 1, 3, 0),
        ("Fjäll", 1, 10, 1),
        ("Oasis", 2, 6, 2),
        ("South", 1, 2, 2),
    ]
    assert_rows(summarize_outputs(spark, paths[1], paths[3], paths[4]), expected)

    detect(spark, *paths, resume=True, threshold=2.5)
    assert list_part_files(tmp_path / "baseline") == initial_baseline_files
    assert read_output_lines(tmp_path / "counts") == [
        "Fjäll\t1",
        "Oasis\t1",
        "South\t2",
    ]

    write_lines(tmp_path / "lines.csv", INPUT_LINES[:2])
    detect(spark, *paths, resume=True, threshold=2.5)
    assert read_output_lines(tmp_path / "baseline") == EXPECTED_BASELINE[-1:]
    assert read_output_lines(tmp_path / "counts") == EXPECTED_COUNTS[-1:]


def test_rejects_uncommitted_output_as_input(spark, tmp_path):
    write_lines(tmp_path / "labels" / "part-0", EXPECTED_LABELS)
    write_lines(tmp_path / "labels" / "_temporary" / "part-1", EXPECTED_LABELS)
    with pytest.raises(ValueError, match="did not finish"):
        phases.count_labels(spark, f"{tmp_path}/labels", f"{tmp_path}/counts")


@pytest.mark.parametrize(
    ("source", "output"),
    [
        ("in", "in"),
        ("in/a.csv", "in/"),
        ("in", "in/out"),
        ("in", "x/../in"),
        ("*/a.csv", "in"),
    ],
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, source, output):
    write_lines(tmp_path / "in" / "a.csv", INPUT_LINES)
    with pytest.raises(ValueError, match="overlaps"):
        phases.build_baseline(
            spark, f"{tmp_path}/{source}", f"file://{tmp_path}/{output}"
        )
    assert (tmp_path / "in" / "a.csv").exists()


@pytest.mark.parametrize("output", ["papers", "papers/notes.txt"])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, paths, output):
    write_lines(tmp_path / "papers" / "notes.txt", ["keep me"])
    with pytest.raises(ValueError, match="not an earlier result"):
        phases.build_baseline(spark, paths[0], f"{tmp_path}/{output}")
    assert (tmp_path / "papers" / "notes.txt").exists()


def test_detect_rejects_missing_and_overlapping_paths(spark, paths):
    with pytest.raises(ValueError, match="needs two inputs"):
        detect(spark, paths[0], paths[1], "", paths[3])
    with pytest.raises(ValueError, match="overlaps"):
        detect(spark, *paths[:4], paths[1])


def test_overrides_are_written_in_key_order_and_idempotent(spark, tmp_path, paths):
    lines = [
        "Zed,2024-01,1,1",
        "Oasis,2024-01,30,5",
        "Coast,2024-01,1,1",
        "Coast,2024-01,NaN,1",
    ]
    overrides_path = write_lines(tmp_path / "kept.csv", lines)
    merged_df = publish_overridden_baseline(spark, paths[0], overrides_path, paths[1])

    updated = "Oasis,2024-01,30.000000,5.000000"
    inserted = "Zed,2024-01,1.000000,1.000000"
    assert read_output_lines(paths[1]) == [
        *EXPECTED_BASELINE[:2],
        updated,
        *EXPECTED_BASELINE[3:],
        inserted,
    ]
    reapplied_df = detection.override_baseline(
        merged_df, readers.read_baseline(spark, overrides_path)
    )
    columns = ["region", "year_month", "mean", "stddev"]
    assert_rows(reapplied_df.select(columns), merged_df.select(columns).collect())


def test_detector_supports_arbitrary_tables(spark, sample_dir):
    events_df = spark.read.parquet(f"{sample_dir}/events.parquet")
    df = events_df.select("event_type", year_month("ts").alias("month"), "value")
    keys = ["event_type", "month"]
    labels_df = detection.label(
        df, detection.compute_baseline(df, keys, "value"), keys, "value"
    )

    pdf = df.toPandas()
    groups = pdf.groupby(keys).value
    z_scores = (pdf.value - groups.transform("mean")) / groups.transform("std", ddof=0)
    assert_rows(
        detection.count_anomalies(labels_df, by=[]), [((z_scores.abs() >= 2).sum(),)]
    )


def test_layout_keys_and_anomaly_rule_are_configurable(spark):
    lines_df = make_df(
        spark, [("a,2024-01,1",), ("a,2024-02,3",), ("b,2024-01,5",)], "line string"
    )
    layout = parsing.LineLayout(region=0, date=1, amount=2)
    parsed_df = parsing.parse_transactions(lines_df, layout)
    df = parsed_df.selectExpr("region AS shop", "amount AS `net fee`")
    baseline_df = detection.compute_baseline(df, ["shop"], "net fee")
    labels_df = detection.label(
        df, baseline_df, ["shop"], "net fee", threshold=1, flag_zero_spread=False
    )
    expected = [("a", -1.0, True), ("a", 1.0, True), ("b", 0.0, False)]
    assert_rows(labels_df.select("shop", "z_score", "is_anomaly"), expected)
