"""Hospital name standardization and region enrichment for raw admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardsight.operators import enrichment, name_matching
from wardsight.plans.admissions import detect_in_admissions, enrich_file
from wardsight.plans.registry import HospitalRegistry
from wardsight.queries import sql
from wardsight.sources.tables import SCHEMAS, read_table, table_path
from wardsight.workspace import checkpoint, new_checkpoint_path, create_snapshot


def enrich_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write admissions with a standardized hospital name and a population-weighted random region."""
    weights = read_table(spark, data_dir, "region_weights")
    input_path = table_path(data_dir, "admissions")
    output_path = new_checkpoint_path(spark, "enriched")
    return enrich_file(spark, input_path, output_path, weights=weights).records


def enrich_ragged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich historical lines, tolerating variable field counts, and add region populations."""
    enriched = enrich_file(
        spark,
        table_path(data_dir, "history_lines"),
        new_checkpoint_path(spark, "enriched"),
        weights=read_table(spark, data_dir, "region_weights"),
        short_rows="pad",
        columns=[
            *StructType.fromDDL(SCHEMAS["admissions"]).names,
            "hospital_cleaned",
            "region",
        ],
        with_population=True,
    )
    columns = (
        "admission_date",
        "hospital",
        "billing_amount",
        "hospital_cleaned",
        "region",
    )
    return enriched.records.select("line_no", "n_fields", *columns, "population")


def admissions_to_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich admissions, run all three detection phases and return anomaly counts by hospital."""
    weights = read_table(spark, data_dir, "region_weights")
    input_path = table_path(data_dir, "admissions")
    output_path = new_checkpoint_path(spark, "admissions")
    return detect_in_admissions(
        spark, input_path, output_path, weights=weights
    ).hospitals


def clean_hospital_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw hospital name with its standardized form and row count."""
    return enrichment.count_spellings(read_table(spark, data_dir, "admissions"))


SPELLINGS_SQL = (
    f"SELECT hospital, hospital_cleaned, n_rows FROM {sql.HOSPITAL_NAME_VARIANTS}"
)


def _read_distinct_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.distinct_hospitals(clean_hospital_names(spark, data_dir))


def distinct_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned hospital names with their spelling and record counts."""
    hospitals = create_snapshot(_read_distinct_hospitals(spark, data_dir))
    return hospitals.rows.withColumn(
        "total_hospitals", lit(hospitals.n_rows).cast("bigint")
    )


DISTINCT_HOSPITALS_SQL = (
    f"SELECT *, count(*) OVER () AS total_hospitals FROM {sql.HOSPITALS}"
)


def region_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's hospital quota in proportion to its population."""
    weights = read_table(spark, data_dir, "region_weights")
    return enrichment.apportion(
        weights, _read_distinct_hospitals(spark, data_dir).count()
    )


REGION_QUOTAS_SQL = f"""
WITH shares AS (
    SELECT region, ord, (SELECT count(*) FROM {sql.HOSPITALS}) AS total,
           sum(population) OVER () AS everyone, population::HUGEINT AS population
    FROM region_weights
), quotas AS (
    SELECT region, ord, total * population // everyone + (
               row_number() OVER (ORDER BY total * population % everyone DESC, ord)
               <= total - sum(total * population // everyone) OVER ())::INT AS quota
    FROM shares
)
SELECT region, ord, quota::BIGINT AS quota,
       (sum(quota) OVER (ORDER BY ord) - quota)::BIGINT AS range_start,
       (sum(quota) OVER (ORDER BY ord))::BIGINT AS range_end
FROM quotas
"""


def assign_hospitals_to_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hospital a reproducible random region, meeting all quotas exactly."""
    weights = read_table(spark, data_dir, "region_weights")
    hospital_names = checkpoint(
        _read_distinct_hospitals(spark, data_dir).select("hospital_cleaned")
    )
    return enrichment.assign_regions(hospital_names, weights).hospitals


def registry_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the admissions that the hospital registry maps to each region or leaves unmapped."""
    registry = read_table(spark, data_dir, "hospital_registry")
    return enrichment.compute_registry_coverage(
        read_table(spark, data_dir, "admissions"), registry
    )


REGISTRY_COVERAGE_SQL = f"""
SELECT coalesce(r.region, 'Unknown') AS region, sum(n_rows)::BIGINT AS n_rows,
       count(DISTINCT hospital_cleaned) AS n_hospitals,
       sum(if(r.region IS NULL, n_rows, 0))::BIGINT AS n_unmapped
FROM {sql.HOSPITAL_NAME_VARIANTS} LEFT JOIN hospital_registry AS r ON r.hospital = hospital_cleaned GROUP BY 1
"""


def extend_hospital_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new hospitals to the registry, preserving existing region assignments."""
    registry = HospitalRegistry(spark, new_checkpoint_path(spark, "registry"))
    registry.initialize(read_table(spark, data_dir, "hospital_registry"))
    weights = read_table(spark, data_dir, "region_weights")
    registry.extend("admissions", read_table(spark, data_dir, "admissions"), weights)
    return registry.table.read().selectExpr(
        "hospital",
        "if(intake = 0, region, NULL) AS previous_region",
        "region",
        "intake > 0 AS is_new",
    )


def similar_hospital_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cleaned names at edit distance 1, to suggest typo corrections."""
    return name_matching.find_similar_names(_read_distinct_hospitals(spark, data_dir))


# DuckDB's built-in edit distance counts bytes, so match on single-character deletions instead.
SIMILAR_NAMES_SQL = f"""
WITH names AS (SELECT hospital_cleaned AS name, n_rows FROM {sql.HOSPITALS} WHERE name <> ''),
shortened AS (
    SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)
), pairs AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM shortened AS a JOIN shortened AS b USING (place, rest) WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest) FROM shortened
)
SELECT name_a, name_b, a.n_rows AS rows_a, b.n_rows AS rows_b
FROM pairs JOIN names AS a ON a.name = name_a JOIN names AS b ON b.name = name_b
"""


def hospital_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar hospital names and propose the most frequent as each canonical name."""
    return name_matching.cluster_similar_names(
        _read_distinct_hospitals(spark, data_dir)
    )


NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS ({SIMILAR_NAMES_SQL}),
links AS (SELECT name_a, name_b FROM pairs UNION ALL SELECT name_b, name_a FROM pairs),
names AS (SELECT hospital_cleaned AS name, n_rows FROM {sql.HOSPITALS} WHERE name <> ''),
reached AS (
    SELECT name AS origin, name FROM names
    UNION
    SELECT origin, name_b FROM reached JOIN links ON name = name_a
)
SELECT origin AS hospital_cleaned, first(name ORDER BY n_rows DESC, name) AS canonical_name,
       count(*) AS cluster_names, sum(n_rows)::BIGINT AS cluster_rows
FROM reached JOIN names USING (name) GROUP BY origin
"""
