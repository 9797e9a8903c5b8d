"""Population weights used to assign hospitals to regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.sources.readers import read_records
from wardsight.sources.tables import SCHEMAS

# Approximate populations of the twelve regions of Morocco, in their official order.
DEFAULT_POPULATIONS = {
    "Tanger-Tetouan-Al Hoceima": 4_000_000,
    "Oriental": 4_300_000,
    "Fès-Meknès": 4_500_000,
    "Rabat-Salé-Kénitra": 4_300_000,
    "Béni Mellal-Khénifra": 3_700_000,
    "Casablanca-Settat": 7_000_000,
    "Marrakech-Safi": 5_300_000,
    "Drâa-Tafilalet": 2_500_000,
    "Souss-Massa": 3_600_000,
    "Guelmim-Oued Noun": 1_000_000,
    "Laâyoune-Sakia El Hamra": 600_000,
    "Dakhla-Oued Ed-Dahab": 300_000,
}


def get_default_weights(spark: SparkSession) -> DataFrame:
    """The built-in regions as ``region, ord, population``."""
    rows = [
        (region, i, population)
        for i, (region, population) in enumerate(DEFAULT_POPULATIONS.items())
    ]
    return spark.createDataFrame(rows, SCHEMAS["region_weights"])


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """``region, ord, population`` from a Parquet table or a CSV file with a header."""
    weights = read_records(spark, path, required=("region", "ord", "population"))
    return weights.selectExpr(
        "region", "bigint(ord) AS ord", "bigint(population) AS population"
    )
