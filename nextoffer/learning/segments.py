"""Customer segmentation using k-means on the scaled features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt

from nextoffer.learning.scaling import Scaler
from nextoffer.operators.features import FEATURES
from nextoffer.session import checkpoint


def segment_customers(
    customers: DataFrame, num_segments: int = 6, num_runs: int = 2
) -> DataFrame:
    """Add each customer's 1-based ``segment`` and their ``distance`` to its centroid.

    Customers with identical features are clustered as one weighted point. The model with the lowest
    training cost out of ``num_runs`` initialisations is used.
    """
    customers = checkpoint(customers.select("customer_id", *FEATURES))
    vector = Scaler.fit(customers).vector()
    features = array_to_vector(vector).alias("features")
    points = checkpoint(customers.groupBy(*FEATURES).count().select(features, "count"))
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return customers.withColumns({"segment": lit(1), "distance": lit(0.0)})

    # MLlib fails if initialisation finds fewer than k distinct points, so use one step per cluster.
    kmeans = KMeans(
        k=num_segments, initSteps=num_segments, weightCol="count", maxIter=50, tol=1e-2
    )
    models = [kmeans.fit(points, {kmeans.seed: seed}) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assigned = best_model.transform(
        customers.select("*", features, vector.alias("vector"))
    )

    dims = range(len(FEATURES))
    centroid = array(*[avg(col("vector")[dim]) for dim in dims])
    centroids = assigned.groupBy("prediction").agg(centroid.alias("centre"))
    squared_diffs = [(col("vector")[dim] - col("centre")[dim]) ** 2 for dim in dims]
    return assigned.join(broadcast(centroids), "prediction").select(
        *customers.columns,
        (col("prediction") + 1).alias("segment"),
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's customer count and unscaled feature means."""
    means = [avg(name).alias(f"mean_{name}") for name in FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("customers"), *means)
