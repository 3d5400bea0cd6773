"""Market segmentation of hotels by price, rating and review count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from staymart.plans.prices.sightings import get_hotels_with_median_price, is_rated
from staymart.scratch import materialize


def segment_hotels(
    facts: DataFrame, hotels: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each rated hotel to a k-means segment, numbered from cheapest to most expensive.

    Prices and review counts are log-transformed, and all three features are scaled to unit variance.
    """
    columns = ["hotel_key", "median_price", "latest_rating", "latest_review_count"]
    rated_hotels = hotels.filter(
        is_rated("latest_rating") & (col("latest_review_count") >= 0)
    )
    priced_hotels = materialize(
        get_hotels_with_median_price(facts, rated_hotels).select(*columns)
    )
    features = [log("median_price"), col("latest_rating"), log1p("latest_review_count")]
    # Detect constant features by min and max, as floating-point error can make their stddev nonzero.
    stddevs = priced_hotels.agg(
        *(when(F.min(x) < F.max(x), stddev_pop(x)) for x in features)
    ).first()
    if not any(stddevs):
        return priced_hotels.withColumn("segment", lit(1))

    scaled_features = array(
        *(feature / stddev for feature, stddev in zip(features, stddevs) if stddev)
    )
    training_data = priced_hotels.withColumn(
        "features", array_to_vector(scaled_features)
    )
    # The default block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row")
    clustered = k_means.fit(training_data).transform(training_data)
    price_levels = (
        clustered.groupBy("prediction").agg(avg(features[0]).alias("level")).collect()
    )
    clusters_by_price = [
        row.prediction for row in sorted(price_levels, key=lambda row: row.level)
    ]
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    return clustered.select(*columns, segment.alias("segment"))
