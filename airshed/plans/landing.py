"""Stored tables: all feeds landed in a new folder, partitioned for the jobs that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.air import ingest_air_readings, quarantine_air_readings
from airshed.plans.dataset import build_training_dataset
from airshed.plans.weather import ingest_array_daily, ingest_array_hourly, ingest_param_payloads, quarantine_payloads
from airshed.session import scratch_path

# Each stored table with the column that parts its folders, if any, and the one that dates its rows.
TABLES = {
    "readings": (ingest_air_readings, "date", "date"),
    "daily_weather": (ingest_param_payloads, None, "date"),
    "array_daily": (ingest_array_daily, "kind", "date"),
    "array_hourly": (ingest_array_hourly, "hour_date", "time"),
    "training_dataset": (build_training_dataset, "year", "date"),
    "rejected_readings": (quarantine_air_readings, None, None),
    "rejected_payloads": (quarantine_payloads, None, None),
}


def write_parts(df: DataFrame, path: str, part: str | None) -> DataFrame:
    """Write ``df`` to the new folder ``path``, one folder per value of ``part``, and read it back."""
    if part is None:
        df.write.parquet(path)
    else:
        df.repartition(part).write.partitionBy(part).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def refresh_stored_tables(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Land all feeds into stored tables, with what was rejected beside them, and report what each holds.

    Tables are complete after every run and written to the new folder ``store`` (a shared scratch
    folder if not given), so readers of the last run's tables are not disturbed; point them to the new
    folder once this returns.  How often and in what parts the feeds arrived makes no difference.
    """
    store = store or scratch_path(spark, "tables")
    report = None
    for name, (job, part, dated) in TABLES.items():
        rows = job(spark, data_dir)
        if part == "hour_date":
            rows = rows.withColumn(part, F.to_date("time"))
        day = F.to_date(dated) if dated else F.lit(None).cast("date")
        held = write_parts(rows, f"{store}/{name}", part).agg(
            F.count("*").alias("n_rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
        line = held.select(F.lit(name).alias("table_name"), "n_rows", "first_date", "last_date")
        report = line if report is None else report.unionByName(line)
    return report
