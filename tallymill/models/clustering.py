"""K-means clustering that handles inputs with fewer distinct points than clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def with_cluster(
    points: DataFrame, k: int, seed: int, n_runs: int = 1, max_iterations: int = 500
) -> DataFrame:
    """Replace the ``point`` array with its zero-based ``cluster``, using the lowest-cost model of ``n_runs`` fits.

    Spark's k-means fails if initialized with fewer distinct centroids than clusters, so ``k`` is capped at the number
    of distinct points and initialization runs one step per centroid. Raises ``RuntimeError`` if the best model has not
    converged before ``max_iterations``.
    """
    k = points.select("point").distinct().limit(k).count()
    if k < 2:
        return points.drop("point").withColumn("cluster", lit(0))
    vectors = points.withColumn("point", array_to_vector("point"))
    kmeans = KMeans(
        k=k,
        initSteps=k,
        maxIter=max_iterations,
        tol=1e-2,
        featuresCol="point",
        predictionCol="cluster",
    )
    models = [kmeans.setSeed(seed + run).fit(vectors) for run in range(n_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"K-means had not settled after {max_iterations} iterations."
        )
    return best_model.transform(vectors).drop("point")
