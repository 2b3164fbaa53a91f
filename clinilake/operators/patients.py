"""Reports on patients across their visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.functions.metrics import as_date, guarded_ratio, month_start


def patient_retention(visits: DataFrame, last_day: dt.date) -> DataFrame:
    """Per month of first visits and month since, how many of its patients came again.

    ``visits`` has one row per visit; completed ones up to ``last_day`` count. Visits are
    reduced to a row per patient and month first, so a patient's window spans the calendar only.
    """
    counted = visits.where((F.col("visit_status") == "Completed") & F.col("patient_id").isNotNull() & (as_date("visit_date") <= F.lit(last_day)))
    months = counted.select("patient_id", month_start("visit_date").alias("month")).distinct()
    since = months.select("month", F.min("month").over(Window.partitionBy("patient_id")).alias("cohort_month"))

    def months_from(start: str, end: Column) -> Column:
        return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

    active = since.groupBy("cohort_month", months_from("cohort_month", F.col("month")).alias("months_since")).agg(F.count("*").alias("active"))
    cohorts = active.where("months_since = 0").select("cohort_month", F.col("active").alias("cohort_size"))
    cells = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), months_from("cohort_month", F.lit(last_day)))))
    return cells.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active", F.lit(0).cast("long")).alias("active_patients")
    ).withColumn("retention_rate", guarded_ratio("active_patients", "cohort_size", 4))
