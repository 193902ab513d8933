"""Clustering and frequent itemset mining on the classifications that practices offer.

Both take the output of ``operators.practices.count_practice_classifications``.
"""

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.functions.arrays import literal_array
from carecensus.sources.workspace import cached, materialize


def segment_practices(practices: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment`` label based on the share of physicians in each classification."""
    practices = materialize(practices)
    classifications = practices.select(F.explode(F.map_keys("holders")).alias("name"))
    names = classifications.agg(F.sort_array(F.collect_set("name"))).first()[0]
    if not names:
        return practices.withColumn("segment", F.lit(0))

    def compute_share(name: Column) -> Column:
        return F.coalesce(F.try_element_at("holders", name), F.lit(0)) / F.col(
            "practice_size"
        )

    shares = array_to_vector(F.transform(literal_array(names, "string"), compute_share))
    # Use VectorAssembler to get sparse vectors, as most practices offer few classifications.
    assembler = VectorAssembler(inputCols=["shares"], outputCol="features")
    features = assembler.transform(practices.withColumn("shares", shares)).drop(
        "shares"
    )
    # The default solver fails when there are fewer distinct feature vectors than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    with cached(features):
        return materialize(kmeans.fit(features).transform(features).drop("features"))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's ``practice_count`` and ``mean_share`` per classification present."""
    sizes = segmented.groupBy("segment").agg(F.count("*").alias("practice_count"))
    return (
        segmented.select(
            "*", F.explode_outer("holders").alias("classification", "physicians")
        )
        .groupBy("segment", "classification")
        .agg(F.sum(F.col("physicians") / F.col("practice_size")).alias("shares"))
        .join(sizes, "segment")
        .select(
            "segment",
            "practice_count",
            "classification",
            (F.col("shares") / F.col("practice_count")).alias("mean_share"),
        )
    )


def find_frequent_itemsets(
    practices: DataFrame, min_practices: int, min_support: float
) -> DataFrame:
    """Find sets of two or more classifications that practices frequently offer together.

    ``min_support`` is a fraction of the practices with at least one classification. Practices with
    exactly one count towards the denominator but can't support such a set, so FP-growth skips them.
    """
    baskets = materialize(practices.select(F.map_keys("holders").alias("items")))
    num_items = F.size("items")
    num_nonempty, num_multi_item = baskets.agg(
        F.count_if(num_items > 0), F.count_if(num_items > 1)
    ).first()
    min_count = max(
        min_practices, math.ceil(Fraction(str(min_support)) * num_nonempty), 1
    )
    if num_multi_item < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # FP-growth uses ceil(minSupport * count); subtract 0.5 to guard against rounding error.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / num_multi_item)
        itemsets = fp_growth.fit(baskets.where(num_items > 1)).freqItemsets
    return itemsets.where(num_items > 1).select(
        F.array_join(F.sort_array("items"), " | ").alias("classifications"),
        num_items.alias("set_size"),
        F.col("freq").alias("practice_count"),
    )
