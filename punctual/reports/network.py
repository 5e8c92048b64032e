"""Route network reports. Graph algorithms iterate over pre-aggregated routes, not flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.flights import filter_valid_keys, is_flagged, is_on_time
from punctual.operators.graphs import find_best_paths, connected_components, page_rank
from punctual.operators.joins import aggregate_by_key
from punctual.schemas import MONTH
from punctual.session import checkpoint_df


def _flight_edges(flights: DataFrame) -> DataFrame:
    return flights.filter("origin != dest").selectExpr(
        "origin AS source",
        "dest AS target",
        "fl_date",
        "arr_delay",
        "cancelled",
        "diverted",
    )


def _operated_edges(flights: DataFrame) -> DataFrame:
    return _flight_edges(flights).filter(~is_flagged("cancelled"))


def airport_ranks(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank, excluding cancelled flights."""
    routes = checkpoint_df(
        _operated_edges(flights)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    unpivot_expr = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, coming)"
    )
    traffic = (
        routes.selectExpr(unpivot_expr)
        .groupBy("node")
        .agg(F.sum("leaving").alias("departures"), F.sum("coming").alias("arrivals"))
    )
    return traffic.join(page_rank(routes, damping), "node").selectExpr(
        "node AS airport", "departures", "arrivals", "rank AS importance"
    )


def monthly_components(flights: DataFrame) -> DataFrame:
    """Return each airport's connected component and the component's size, per month."""
    routes = (
        filter_valid_keys(_operated_edges(flights))
        .select(*MONTH, "source", "target")
        .distinct()
    )
    components = connected_components(routes, MONTH)
    component_key = [*MONTH, "component"]
    sizes = aggregate_by_key(
        components, component_key, F.count("*").cast("int").alias("component_size")
    )
    return components.join(sizes, component_key).select(
        *MONTH, F.col("node").alias("airport"), "component", "component_size"
    )


def itineraries(flights: DataFrame) -> DataFrame:
    """Compute the fewest legs and highest path reliability for each pair of connected airports.

    A route's reliability is its share of undisrupted flights, with Laplace (add-one) smoothing so
    that a low-volume route never gets a probability of 0 or 1.
    """
    is_undisrupted = (
        is_on_time("arr_delay") & ~is_flagged("cancelled") & ~is_flagged("diverted")
    )
    reliability = (F.count_if(is_undisrupted) + 1) / (F.count("*") + 2)
    routes = checkpoint_df(
        _flight_edges(flights)
        .groupBy("source", "target")
        .agg(reliability.alias("chance"))
    )
    return (
        find_best_paths(routes)
        .join(routes, ["source", "target"], "left")
        .selectExpr(
            "source AS origin",
            "target AS dest",
            "fewest_links AS fewest_legs",
            "best_chance AS best_reliability",
            "chance AS direct_reliability",
        )
    )
