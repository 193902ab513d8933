"""Fast approximate aggregations with known error bounds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.defaults import SNAPSHOT_DAY
from carecensus.operators import practices, sketches
from carecensus.plans.inputs import read_physicians, read_physicians_and_taxonomy
from carecensus.sources.output import Output


def approx_practice_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    delivery: str = "snapshot"
) -> DataFrame:
    """Estimate the number of distinct practices per state and overall, across deliveries.

    One sketch per state is stored, keyed by ``delivery``. Within the same ``output_dir``, a new
    delivery is merged with the earlier ones, and reusing a delivery name replaces its sketches.
    """
    state_sketches = sketches.build_practice_sketches(read_physicians(spark, data_dir))
    state_sketches = state_sketches.withColumn("delivery", F.lit(delivery))
    output = Output.for_job(spark, "approx_practice_counts", output_dir)
    if output.current():
        state_sketches = (
            output.read("sketches")
            .where(F.col("delivery") != delivery)
            .union(state_sketches)
        )
    return sketches.estimate_practice_counts(
        output.publish(sketches=state_sketches)["sketches"]
    )


def approx_practice_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of practice size in every state."""
    return sketches.compute_size_quantiles(
        practices.sizes(read_physicians(spark, data_dir))
    )


def approx_tenure_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Estimate quantiles of physician tenure (days registered) per classification."""
    return sketches.compute_tenure_quantiles(
        *read_physicians_and_taxonomy(spark, data_dir), as_of
    )


def approx_crowded_practices(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter addresses, such as head offices, with a large share of all physicians."""
    return sketches.find_heavy_hitter_practices(read_physicians(spark, data_dir), share)
