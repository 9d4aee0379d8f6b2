"""Render reconciliation reports and write one text file per window."""

from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_timestamp,
    format_number,
    format_string,
    lit,
    nullif,
    regexp_replace,
    translate,
    unix_micros,
)

from txrisk.functions.clock import format_fractional_seconds, format_utc
from txrisk.functions.money import format_money, format_percentage
from txrisk.operators.keys import get_first_per_key
from txrisk.storage import SharedPath, staging_folder

# Downstream users and scripts depend on this layout.
REPORT_TEMPLATE = """
=====================================
   RECONCILIATION REPORT
   Window : {window_text}
   Created: {created} UTC
=====================================

INGRESS SUMMARY
  Total Transactions : {total_count}
  Total Ingress Amt  : {total_amount}

VALIDATED (NON-FRAUD)
  Transaction Count  : {valid_count}
  Validated Amount   : {valid_amount}  ({validation_rate})

FRAUD BLOCKED
  Transaction Count  : {fraud_count}
  Fraud Amount       : {fraud_amount}  ({fraud_rate})

RECONCILIATION CHECK
  Validated          : {valid_amount}
+ Fraud Blocked      : {fraud_amount}
                       ---------------------
= Total Ingress      : {total_amount}  (Balanced)
=====================================
"""


def _render_template(template: str) -> Column:
    """Replace each `{name}` placeholder in `template` with the column of that name."""
    parts = []
    for literal_text, col_name, _, _ in Formatter().parse(template):
        parts += (
            [lit(literal_text), F.col(col_name)] if col_name else [lit(literal_text)]
        )
    return concat(*parts)


def _format_timestamp(col_name: str) -> Column:
    return concat_ws(
        "",
        format_utc(col_name),
        nullif(format_fractional_seconds(col_name), lit(".000000")),
    )


def render_reports(totals_df: DataFrame) -> DataFrame:
    """Return one row per `file_name` with the formatted `compute_window_totals` metrics and the full `report`.

    Windows that end within the same second share a file name; only the latest is kept.
    """
    file_name = format_string(
        "reconciliation_%s.txt", translate(format_utc("window_end", "_"), ":", "-")
    )
    deduplicated_df = get_first_per_key(
        totals_df.withColumn("file_name", file_name),
        ["file_name"],
        [-unix_micros("window_end")],
    )

    formatted_cols = {
        "window_text": concat_ws(
            " -> ", _format_timestamp("window_start"), _format_timestamp("window_end")
        )
    }
    for prefix, rate_name in (
        ("total", None),
        ("valid", "validation_rate"),
        ("fraud", "fraud_rate"),
    ):
        formatted_cols[f"{prefix}_count"] = format_number(f"{prefix}_count", 0)
        formatted_cols[f"{prefix}_amount"] = format_money(f"{prefix}_amount")
        if rate_name:
            formatted_cols[rate_name] = format_percentage(
                F.col(f"{prefix}_amount"), F.col("total_amount")
            )
    return (
        deduplicated_df.select(
            "file_name", *(col.alias(name) for name, col in formatted_cols.items())
        )
        .withColumn("created", format_utc(current_timestamp(), " "))
        .withColumn("report", _render_template(REPORT_TEMPLATE))
        .drop("created")
    )


class ReportFileSink:
    """A sink that stores reports as text files in the `reports` directory under `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = SharedPath(spark, output_dir) / "reports"

    def write(self, reports_df: DataFrame) -> None:
        """Stage the `render_reports` output from the executors, then move each file into place, overwriting if needed."""
        # Strip the trailing newline because the text writer appends one to every row.
        text_df = reports_df.select("file_name", regexp_replace("report", r"\n\z", ""))
        repartitioned_df = text_df.repartition(
            self._spark.sparkContext.defaultParallelism, "file_name"
        )
        with staging_folder(self._folder) as staging_dir:
            repartitioned_df.write.partitionBy("file_name").text(
                staging_dir.path, compression="none"
            )
            for part_file in staging_dir.glob("file_name=*/part-*"):
                part_file.move_to(
                    self._folder / part_file.parent.name.removeprefix("file_name="),
                    replace=True,
                )

    def read(self) -> DataFrame:
        """Read all stored reports as `file_name` and `report` columns."""
        files_df = self._spark.read.text(self._folder.path, wholetext=True)
        return files_df.select("_metadata.file_name", F.col("value").alias("report"))
