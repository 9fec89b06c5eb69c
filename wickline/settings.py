"""Spark session settings for tuning the library."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Minimum rows per series segment. Below this, a single task is cheaper than splitting the series.
MIN_SEGMENT_ROWS = Setting("spark.wickline.minSegmentRows", 10_000)

# Maximum measured size of a lookup table for a broadcast join.
MAX_BROADCAST_BYTES = Setting("spark.wickline.maxBroadcastBytes", 32 * 1024 * 1024)

# Maximum size of the split statistics a task may shuffle during forest training. Caps tree depth.
MAX_FOREST_BYTES = Setting("spark.wickline.maxForestBytes", 2 * 1024**3)

# Maximum total splits across a job's forests of one type, since they are all held in memory.
MAX_FOREST_SPLITS = Setting("spark.wickline.maxForestSplits", 320_000)

# Number of concurrent model fits. Each caches its own copy of its training data.
PARALLEL_FITS = Setting("spark.wickline.parallelFits", 8)
