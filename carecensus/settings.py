"""Tuning settings read from the Spark session. They affect query plans but not results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Row count above which a key is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.carecensus.hotKeyRows", 100_000)

# Inputs up to this size fit in a single task, so hot key detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.carecensus.smallInputBytes", 8 << 20)

# Target bucket size for tables that receive upserts.
BUCKET_BYTES = Setting("spark.carecensus.bucketBytes", 8 << 20)

# A table is broadcast only if its size has been measured and does not exceed this threshold.
BROADCAST_BYTES = Setting("spark.carecensus.broadcastBytes", 32 << 20)
