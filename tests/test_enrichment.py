"""Tests for hospital-to-region assignment and the jobs that use it. All names are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests import awkward
from tests.support import (
    assert_rows,
    configured,
    connect_duckdb,
    query_duckdb,
    make_df,
    read_output_lines,
    write_lines,
)
from wardsight.operators import enrichment
from wardsight.plans.admissions import detect_in_admissions, enrich_file
from wardsight.plans.detect import PhaseFailed
from wardsight.plans.registry import HospitalRegistry
from wardsight.queries import enrichment as queries
from wardsight.queries import sql
from wardsight.session import MAX_BROADCAST_BYTES
from wardsight.sources import readers, writers
from wardsight.sources.tables import SCHEMAS, read_table, table_path
from wardsight.sources.weights import get_default_weights


def make_weights_df(spark, *populations):
    rows = [
        (f"R{index}", index, population) for index, population in enumerate(populations)
    ]
    return make_df(spark, rows[::-1], SCHEMAS["region_weights"])


def compute_quotas(weights, total):
    return [
        row.quota
        for row in enrichment.apportion(weights, total).orderBy("ord").collect()
    ]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (0, [0] * 12),
        (4, [0, 1, 1, 0, 0, 1, 1, 0, 0, 0, 0, 0]),
        (100, [10, 11, 11, 10, 9, 17, 13, 6, 9, 2, 1, 1]),
    ],
)
def test_remainder_ties_are_broken_by_region_order(spark, total, expected):
    assert compute_quotas(get_default_weights(spark), total) == expected


def test_remainders_are_exact_beyond_double_precision(spark):
    assert compute_quotas(
        make_weights_df(spark, 2**62, 2**62 + 1), 2 * 10**12 + 1
    ) == [10**12, 10**12 + 1]


@pytest.mark.parametrize("populations", [(5, -1), (0, 0), ()])
def test_rejects_invalid_weights(spark, populations):
    with pytest.raises(Exception, match="populations must"):
        enrichment.apportion(make_weights_df(spark, *populations), 0)


def test_region_assignment_depends_only_on_names_and_seed(spark):
    names = spark.range(3000).selectExpr(
        "format_string('H%04d', id) AS hospital_cleaned"
    )
    weights = make_weights_df(spark, 1, 0, 2998, 1)

    def collect_assignments(df, seed):
        return sorted(enrichment.assign_regions(df, weights, seed).hospitals.collect())

    assignments = collect_assignments(names, 42)
    positions = [row.draw_no for row in assignments]
    assert sorted(positions) == list(range(3000))
    assert all(
        row.region == {0: "R0", 2999: "R3"}.get(row.draw_no, "R2")
        for row in assignments
    )
    assert abs(np.corrcoef(positions, range(3000))[0, 1]) < 0.06
    assert collect_assignments(names.repartition(5), 42) == assignments
    assert (
        abs(
            np.corrcoef(
                positions, [row.draw_no for row in collect_assignments(names, 43)]
            )[0, 1]
        )
        < 0.06
    )


def test_enrichment_preserves_rows_and_fills_quotas(spark, folder):
    assignments = queries.assign_hospitals_to_regions(spark, folder).collect()
    quotas = query_duckdb(folder, f"({queries.REGION_QUOTAS_SQL})").set_index("region")
    assert sorted(row.draw_no for row in assignments) == list(range(quotas.quota.sum()))
    for row in assignments:
        assert (
            quotas.range_start[row.region] <= row.draw_no < quotas.range_end[row.region]
        )

    regions = {row.hospital_cleaned: row.region for row in assignments} | {
        None: "Unknown"
    }
    with connect_duckdb(folder) as connection:
        cleaned_names = {
            row[0]: row[1] for row in connection.sql(queries.SPELLINGS_SQL).fetchall()
        }
        raw_rows = connection.sql("FROM admissions").fetchall()
    expected = [
        (*row, cleaned_names[row[7]], regions[cleaned_names[row[7]]])
        for row in raw_rows
    ]
    assert_rows(queries.enrich_admissions(spark, folder), expected)


@pytest.mark.parametrize(("n_names", "limit"), [(0, -1), (2, 0), (20_000, 2**20)])
def test_regions_are_unchanged_when_broadcast_limit_is_exceeded(spark, n_names, limit):
    # Synthetic names. The regions include a duplicate, a null name and a zero population.
    names = [f"oak {i}" for i in range(n_names)]
    edge_cases = ["", " ", *["oak 0"] * 50, "\tOAK 1\xa0"] if names else []
    records = make_df(
        spark, enumerate([*names, *edge_cases, None, None]), "id int, hospital string"
    )
    regions = [("A", 0, 5), ("B", 1, 0), (None, 2, 3), ("A", 3, 4)]
    regions += [(f"R{i}", i, 1) for i in range(4, 20)]
    weights = make_df(spark, regions, "region string, ord bigint, population bigint")
    expected = enrichment.enrich(records, weights, seed=7).records
    with configured(spark, {MAX_BROADCAST_BYTES: str(limit)}):
        actual = enrichment.enrich(records, weights, seed=7).records
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, expected.collect())


def test_supports_custom_name_column(spark, tight_limits):
    records = make_df(spark, [("oak",)] * 12, "name string").toDF("Site no.")
    enriched = enrichment.enrich(
        records, make_weights_df(spark, 1), name_column="Site no."
    )
    assert_rows(enriched.records, [("oak", "Oak", "R0")] * 12)


def test_edge_case_values_round_trip_through_raw_and_enriched_csv(
    spark, tmp_path, awkward_dir, tight_limits
):
    writers.write_records(
        read_table(spark, awkward_dir, "admissions"), f"{tmp_path}/raw"
    )
    result = enrich_file(spark, f"{tmp_path}/raw", f"{tmp_path}/out", multi_line=True)

    output_df = readers.read_records(spark, f"{tmp_path}/out", multiLine=True)
    raw_rows = awkward.tables()["admissions"]
    assert_rows(output_df.drop("hospital_cleaned", "region"), raw_rows)
    assert_rows(output_df, result.records.collect())
    assert result.n_unmapped == sum(row[7] is None for row in raw_rows)


def test_preserves_column_names_and_replaces_existing_region(spark, tmp_path):
    lines = ["Region,Room no.,Hospital", "Old,007, oak ", "Old,,"]
    source = write_lines(tmp_path / "raw.csv", lines)
    enrich_file(spark, source, f"{tmp_path}/out", weights=make_weights_df(spark, 1))
    header = "Room no.,Hospital,hospital_cleaned,region"
    assert read_output_lines(tmp_path / "out") == [
        header,
        "007, oak ,Oak,R0",
        ",,,Unknown",
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (None, "does not exist"),
        ([], "is empty"),
        (["name,clinic", "a,b"], "no column named hospital"),
        (["name,hospital", "a,b,c"], "FAILED_READ_FILE"),
    ],
)
def test_rejects_invalid_input_file(spark, tmp_path, content, problem):
    if content is not None:
        write_lines(tmp_path / "raw.csv", content)
    with pytest.raises(PhaseFailed, match=problem):
        detect_in_admissions(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out")
    assert not (tmp_path / "out" / "baseline").exists()


def test_hospital_counts_match_reference_sql_for_assigned_regions(
    spark, tmp_path, folder
):
    weights = read_table(spark, folder, "region_weights")
    source = table_path(folder, "admissions")
    run = detect_in_admissions(spark, source, str(tmp_path), weights=weights)

    def quote_csv_field(column):
        return f"""'"' || replace(coalesce({column}, ''), '"', '""') || '"'"""

    reference_sql = f"""
        WITH lines AS (
            SELECT s.hospital_cleaned, row_number() OVER () AS line_no,
                   ',,,,,' || {quote_csv_field("admission_date")} || ',,,,' || {quote_csv_field("billing_amount")}
                       || ',,,,,,,' || {quote_csv_field("region")} AS line
            FROM admissions AS a
            JOIN {sql.HOSPITAL_NAME_VARIANTS} AS s ON a.hospital IS NOT DISTINCT FROM s.hospital
            JOIN drawn AS d ON d.hospital_cleaned IS NOT DISTINCT FROM s.hospital_cleaned
        )
        SELECT hospital_cleaned, region, count(*), count(*) FILTER (reason IS NULL),
               count(*) FILTER (reason IS NULL AND (stddev = 0 OR abs(amount - mean) / stddev >= 2))
        FROM {sql.checked_lines("lines")}
        LEFT JOIN {sql.baseline(sql.valid_lines("lines"))} USING (region, year_month) GROUP BY ALL"""
    with connect_duckdb(folder) as connection:
        connection.register("drawn", run.hospitals.toArrow())
        expected = connection.sql(reference_sql).fetchall()

    assert_rows(run.hospitals, expected)
    assert_rows(
        run.counts,
        sum((Counter({row[1]: row[4]}) for row in expected), Counter()).items(),
    )
    assert len(read_output_lines(tmp_path / "labels")) == sum(
        row[3] for row in expected
    )
    assert len(read_output_lines(tmp_path / "rejected")) == sum(
        row[2] - row[3] for row in expected
    )


def test_extra_input_column_does_not_shift_region(spark, tmp_path):
    lines = [
        "a,b,c,d,e,date,g,hospital,i,amount,k,l,m,n,o,p",
        ",,,,,2024-01-05,,oak,,10,,,,,,",
    ]
    source = write_lines(tmp_path / "raw.csv", lines)
    run = detect_in_admissions(
        spark, source, f"{tmp_path}/out", weights=make_weights_df(spark, 1)
    )
    assert_rows(run.counts, [("R0", 1)])


def test_new_hospitals_are_apportioned_separately(spark, folder):
    rows = queries.extend_hospital_registry(spark, folder).collect()
    registered = dict(query_duckdb(folder, "hospital_registry").values)
    new_names = set(query_duckdb(folder, sql.HOSPITALS).hospital_cleaned) - set(
        registered
    )

    existing_rows = [row for row in rows if not row.is_new]
    assert_rows(
        existing_rows,
        [(name, region, region, False) for name, region in registered.items()],
    )
    new_rows = [row for row in rows if row.is_new]
    assert_rows([row[:2] for row in new_rows], [(name, None) for name in new_names])
    quotas = enrichment.apportion(
        read_table(spark, folder, "region_weights"), len(new_names)
    ).collect()
    assert Counter(row.region for row in new_rows) == Counter(
        {q.region: q.quota for q in quotas}
    )


def test_registry_merge_is_idempotent(spark, tmp_path):
    registry = HospitalRegistry(spark, str(tmp_path))
    records = make_df(spark, [("oak",), ("elm",), (None,)], "hospital string")
    snapshots = []
    for batch_id, seed in [("monday", 1), ("monday", 2), ("tuesday", 3)]:
        registry.initialize(
            make_df(spark, [("Oak", "Old")], SCHEMAS["hospital_registry"])
        )
        registry.extend(batch_id, records, make_weights_df(spark, 1), seed)
        snapshots.append(sorted(registry.table.read().collect()))
    assert snapshots == [[("Elm", "R0", 1), ("Oak", "Old", 0)]] * 3
