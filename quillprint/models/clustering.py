"""Grouping passages of like style without looking at their authors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.functions.arrays import l2_norm
from quillprint.models.mllib import MAX_ITERATIONS
from quillprint.operators.sampling import SEED
from quillprint.runtime.parallel import choose_task_count
from quillprint.runtime.sizing import broadcast_if_small
from quillprint.runtime.workspace import materialize

_LAYOUT_BUCKETS = 256


def cluster_points(
    points: DataFrame, key: str, n_clusters: int, seed: int = SEED
) -> DataFrame:
    """Group ``features`` by k-means; add ``cluster`` and the ``distance`` to the cluster's mean.

    MLlib's seeding depends on how the rows lie. They are therefore laid out by their unique
    ``key`` and their number alone, so that any cluster finds the same groups.
    """
    [(n_values,)] = points.agg(F.sum(F.size("features"))).collect()
    if not n_values:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    points = points.withColumn("point", array_to_vector("features"))
    n_tasks = choose_task_count(n_values, n_values * n_clusters, _LAYOUT_BUCKETS)
    estimator = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=n_clusters,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.setSeed(seed).fit(
        points.repartition(n_tasks, key).sortWithinPartitions(key)
    )

    assigned = model.transform(points)
    mean = vector_to_array(Summarizer.mean(F.col("point")))
    means = materialize(assigned.groupBy("cluster").agg(mean.alias("mean")))
    offsets = F.zip_with("features", "mean", lambda x, centre: x - centre)
    return (
        assigned.join(broadcast_if_small(means), "cluster")
        .withColumn("distance", l2_norm(offsets))
        .drop("point", "mean")
    )
