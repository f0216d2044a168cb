"""The station network: importance, connectivity, reach, communities and zones.

The route graph has one node per station id seen at either end of a trip
and one directed edge per ordered pair of different stations, weighted by
trips.  It is built by one aggregate over the trips; its size is bounded
by the number of station pairs, so the iterative graph operators run over
a small, fixed-size table whatever the trip volume.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.parsing import read_int
from spokeflow.operators.graph import bfs_hops, connected_components, modularity_groups, pagerank
from spokeflow.plans.stations import station_catalog
from spokeflow.plans.trips import trips
from spokeflow.session import materialize
from spokeflow.sources.tables import read_ride_lines


def route_graph(trips_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: station ids, and trips per ordered pair of different stations."""
    t = trips_df.select(read_int("start_station_id").alias("s"), read_int("end_station_id").alias("e"))
    nodes = (
        t.select(F.col("s").alias("id"))
        .unionByName(t.select(F.col("e").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    edges = (
        t.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") != F.col("e")))
        .groupBy(F.col("s").alias("src"), F.col("e").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return materialize(nodes), materialize(edges)


def station_pagerank(trips_df: DataFrame) -> DataFrame:
    """Weighted PageRank of every station, with its total out-edge trips."""
    nodes, edges = route_graph(trips_df)
    ranks = pagerank(nodes, edges)
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_trips"))
    return ranks.join(out, ranks.id == out.src, "left").select(
        F.col("id").alias("station_id"), "rank", F.coalesce("out_trips", F.lit(0)).cast("bigint").alias("out_trips")
    )


def station_components(trips_df: DataFrame) -> DataFrame:
    """Groups of stations linked by any trip, ignoring direction, with their sizes."""
    nodes, edges = route_graph(trips_df)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("station_id"), "component", "size")


def hub_station(trips_df: DataFrame):
    """The start station id with the most trips (ties: smaller id), or ``None``."""
    counts = (
        trips_df.select(read_int("start_station_id").alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    row = counts.orderBy(F.desc("n"), "s").limit(1).collect()
    return row[0]["s"] if row else None


def station_hop_distance(trips_df: DataFrame) -> DataFrame:
    """Fewest trips to move a bike from the hub to each reachable station.

    ``via_trips`` is the heaviest edge into the station from a station one
    hop nearer the hub (0 for the hub).
    """
    nodes, edges = route_graph(trips_df)
    hub = hub_station(trips_df)
    if hub is None:
        return nodes.limit(0).select(
            F.col("id").alias("station_id"), F.lit(0).alias("hops"), F.lit(0).cast("bigint").alias("via_trips")
        )
    hops = bfs_hops(nodes, edges, hub)
    u = hops.select(F.col("id").alias("src"), F.col("hops").alias("_hu"))
    via = (
        edges.join(u, "src")
        .join(hops.select(F.col("id").alias("dst"), F.col("hops").alias("_hv")), "dst")
        .where(F.col("_hu") == F.col("_hv") - 1)
        .groupBy("dst")
        .agg(F.max("weight").alias("via_trips"))
    )
    return hops.join(via, hops.id == via.dst, "left").select(
        F.col("id").alias("station_id"),
        F.col("hops").cast("int").alias("hops"),
        F.coalesce("via_trips", F.lit(0)).cast("bigint").alias("via_trips"),
    )


def station_communities(trips_df: DataFrame) -> DataFrame:
    """Communities of stations that trade more trips with each other than their sizes predict.

    See :func:`~spokeflow.operators.graph.modularity_groups`.  Returns ``station_id, community``
    (a member station id), ``size`` and ``internal_share``: the share of
    the trips touching the community that stay inside it.
    """
    nodes, edges = route_graph(trips_df)
    labels = modularity_groups(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    la = labels.select(F.col("id").alias("src"), F.col("label").alias("_la"))
    lb = labels.select(F.col("id").alias("dst"), F.col("label").alias("_lb"))
    flows = edges.join(la, "src").join(lb, "dst")
    touching = flows.select(F.col("_la").alias("label"), "weight", (F.col("_la") == F.col("_lb")).alias("_in")).unionByName(
        flows.where(F.col("_la") != F.col("_lb")).select(F.col("_lb").alias("label"), "weight", F.lit(False).alias("_in"))
    )
    share = touching.groupBy("label").agg(
        (F.sum(F.when(F.col("_in"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("internal_share")
    )
    return (
        labels.join(sizes, "label")
        .join(share, "label", "left")
        .select(F.col("id").alias("station_id"), F.col("label").alias("community"), "size", "internal_share")
    )


def station_clusters(trips_df: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Service zones: k-means over station position and trip volume.

    Features are the station's usual latitude and longitude (from the
    station catalog) and the logarithm of trips starting or ending there,
    standardized so that position and flow weigh alike.  Stations without
    a known position have no zone.
    """
    cols = [f"{p}_station_{c}" for p in ("start", "end") for c in ("id", "name", "latitude", "longitude")]
    catalog = station_catalog(trips_df.select("src_file", "src_line", "start_time", *cols))
    catalog = materialize(catalog)
    unplaced = catalog.where(F.col("latitude").isNull()).select(
        "station_id", F.lit(None).cast("int").alias("zone"), "latitude", "longitude", F.col("ends").cast("bigint").alias("trips")
    )
    stations = catalog.where(F.col("latitude").isNotNull()).select(
        "station_id", "latitude", "longitude", F.log1p("ends").alias("log_trips"), "ends"
    )
    stations = materialize(stations)
    n = stations.count()
    if n == 0:
        return unplaced
    assembled = VectorAssembler(inputCols=["latitude", "longitude", "log_trips"], outputCol="_raw").transform(stations)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="zone").fit(scaled)
    return model.transform(scaled).select(
        "station_id", F.col("zone").cast("int").alias("zone"), "latitude", "longitude", F.col("ends").cast("bigint").alias("trips")
    ).unionByName(unplaced)


# --- runners -----------------------------------------------------------------


def _trips(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return trips(read_ride_lines(spark, tables_dir), columns)


def station_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_pagerank(_trips(spark, tables_dir, "start_station_id", "end_station_id"))


def station_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_components(_trips(spark, tables_dir, "start_station_id", "end_station_id"))


def station_hop_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_hop_distance(_trips(spark, tables_dir, "start_station_id", "end_station_id"))


def station_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_communities(_trips(spark, tables_dir, "start_station_id", "end_station_id"))


def station_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"{p}_station_{c}" for p in ("start", "end") for c in ("id", "name", "latitude", "longitude")]
    return station_clusters(_trips(spark, tables_dir, "start_time", *cols))
