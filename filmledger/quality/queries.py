"""Data-quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filmledger.quality import people, profile, validation
from filmledger.sources.inputs import CATALOG, RAW_MOVIES


def value_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each flattened raw field."""
    return profile.get_top_value_counts(RAW_MOVIES.read_as_stored(spark, data_dir))


def field_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and implausible values in each raw field."""
    return profile.count_anomalies(RAW_MOVIES.read(spark, data_dir))


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalogue's schema and ids, and list films that violate data-quality rules."""
    films = CATALOG.read_as_stored(spark, data_dir)
    validation.validate_structure(films)
    return validation.find_rule_violations(films)


def credit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing credits and names by language."""
    return people.credit_coverage(RAW_MOVIES.read(spark, data_dir))


def person_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared names and spelling variants, which grouping by name wrongly merges or splits."""
    return people.find_name_conflicts(RAW_MOVIES.read(spark, data_dir))
