"""Write CSV reports and read them back losslessly."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carecensus.functions.arrays import literal_array

# Standard CSV: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report to a new directory, sorted by ``state`` if present, and read it back."""
    sorted_df = report.orderBy("state") if "state" in report.columns else report
    sorted_df.write.options(**_CSV_OPTIONS).csv(path)
    return read_report(report.sparkSession, path, report.schema)


def read_report(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a report. Without a schema, columns are named from the header and read as strings."""
    # Quoted empty strings are read as null by default. A unique nullValue sentinel prevents that.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)
    return reader.csv(path, schema=schema)


def pivot_by_day(series_df: DataFrame, start: date, end: date) -> DataFrame:
    """Pivot ``(state, day, active_count)`` to one row per state and one column per day."""
    day_labels = [
        str(start + timedelta(offset)) for offset in range((end - start).days + 1)
    ]
    labelled_df = series_df.withColumn("day", F.col("day").cast("string"))
    return (
        labelled_df.groupBy("state")
        .pivot("day", day_labels)
        .agg(F.first("active_count"))
    )


def unpivot_to_points(wide_df: DataFrame) -> DataFrame:
    """Unpivot all columns except the first into ``(state, point_no, label, value)`` rows."""
    labels = wide_df.columns[1:]
    value_columns = [f"cell_{index}" for index in range(len(labels))]
    label = literal_array(labels, "string")[F.col("point_no")].alias("label")
    return (
        wide_df.toDF("state", *value_columns)
        .select(
            "state", F.posexplode(F.array(*value_columns)).alias("point_no", "value")
        )
        .select("state", "point_no", label, F.col("value").cast("long"))
    )
