"""User location analysis: evidence for the distant users report and finer-grained location-based fraud signals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from tillwatch.functions import geodesy
from tillwatch.functions.coordinates import (
    normalize_latitude,
    normalize_longitude,
    has_location,
    get_normalized_point,
)
from tillwatch.functions.times import timedelta_to_micros, micros_between
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.operators.spatial.blocks import aggregate_locations
from tillwatch.operators.spatial.encounters import encounters
from tillwatch.operators.spatial.farthest import (
    coarsened,
    farthest_pairs,
    grown_distances,
)
from tillwatch.operators.spatial.grid import Grid
from tillwatch.operators.spatial.median import compute_geometric_medians
from tillwatch.operators.spatial.nearest import find_nearest_neighbours
from tillwatch.operators.spatial.pair_counts import count_far_pairs
from tillwatch.plans.reports import (
    FAR_METERS,
    filter_with_location,
    get_user_observations,
)
from tillwatch.schema import TEXT_TYPE, TIMESTAMP_TYPE, record
from tillwatch.scratch import checkpoint
from tillwatch.sources.tables import Table

# Speeds above this are faster than an airliner.
IMPOSSIBLE_KMH = 900.0


def find_distant_user_evidence(
    transactions: DataFrame, far_meters: float = FAR_METERS
) -> DataFrame:
    """Return each distant user's maximum distance and the ids of an earlier and a later transaction that far apart."""
    observations = get_user_observations(
        transactions, "transaction_id"
    ).withColumnRenamed("transaction_id", "id")
    left, right = col("left"), col("right")
    left_is_earlier = left.first < right.last
    return farthest_pairs(observations, far_meters).select(
        _group_as_email(),
        col("meters").alias("max_distance_meters"),
        when(left_is_earlier, left.first_visit.id)
        .otherwise(right.first_visit.id)
        .alias("earlier_id"),
        when(left_is_earlier, right.last_visit.id)
        .otherwise(left.last_visit.id)
        .alias("later_id"),
    )


def estimate_max_distances(
    transactions: DataFrame, tolerance: float = 0.01, far_meters: float = FAR_METERS
) -> DataFrame:
    """Estimate each user's maximum distance to within `tolerance`. Long histories are reduced before the shuffle."""
    pairs = farthest_pairs(coarsened(get_user_observations(transactions), tolerance))
    meters = col("meters")
    return pairs.select(
        _group_as_email(),
        meters.alias("approx_distance_meters"),
        (meters > far_meters).alias("flagged"),
    )


def distant_users_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the distant users report."""
    return Table(
        spark,
        path,
        record(email=TEXT_TYPE, max_distance_meters=DoubleType()),
        ["email"],
        bucketed_by=["email"],
    )


def update_distant_users(
    report: Table,
    transactions: DataFrame,
    added: DataFrame,
    label: str | None = None,
    far_meters: float = FAR_METERS,
) -> None:
    """Incrementally update the saved report from `transactions`, which includes the new rows in `added`.

    Only users with added rows are recomputed, and only changed rows are upserted.
    """
    existing_distances = report.read_near(added).toDF("group", "meters")
    updates = grown_distances(
        get_user_observations(transactions),
        get_user_observations(added),
        existing_distances,
        far_meters,
    )
    report.merge(updates.toDF("email", "max_distance_meters"), label)


def refresh_distant_users(
    report: Table,
    transactions: DataFrame,
    added: DataFrame,
    label: str | None = None,
    far_meters: float = FAR_METERS,
) -> DataFrame:
    """Run `update_distant_users` and return the updated report with each user's `previous_distance_meters`."""
    previous_report = report.read().withColumnRenamed(
        "max_distance_meters", "previous_distance_meters"
    )
    update_distant_users(report, transactions, added, label, far_meters)
    return (
        report.read()
        .join(previous_report, "email", "left")
        .withColumn("newly_flagged", isnull("previous_distance_meters"))
    )


def count_far_pairs_per_user(
    transactions: DataFrame, far_meters: float = FAR_METERS
) -> DataFrame:
    """Count each user's transaction pairs with different timestamps, and those more than `far_meters` apart.

    Both counts are taken over the full history, minus the pairs that share a timestamp.
    """
    observations = get_user_observations(transactions)
    has_multiple_locations = (F.min("lat") < F.max("lat")) | (
        F.min("lon") < F.max("lon")
    )
    by_timestamp = observations.groupBy("group", "time").agg(
        count("*").alias("n"), has_multiple_locations.alias("scattered")
    )
    timestamp_ties = checkpoint(by_timestamp.where(col("n") > 1))

    def with_group_key(df: DataFrame, timestamp: Column) -> DataFrame:
        return df.select(
            struct(_group_as_email(), timestamp.alias("instant")).alias("group"),
            "lat",
            "lon",
            "time",
        )

    def count_pairs(n: Column) -> Column:
        return shiftright(n * (n - 1), 1)

    simultaneous = lookup_join(
        observations, timestamp_ties.where("scattered"), ["group", "time"], "left_semi"
    )
    keyed_observations = with_group_key(
        observations, lit(None).cast(TIMESTAMP_TYPE)
    ).union(with_group_key(simultaneous, col("time")))
    far_pair_counts = count_far_pairs(keyed_observations, far_meters)
    sign = when(col("group.instant").isNull(), 1).otherwise(-1)
    signed_counts = (
        observations.groupBy(_group_as_email())
        .agg(count_pairs(count("*")).alias("pairs"), lit(0).alias("far"))
        .union(timestamp_ties.select("group", -count_pairs(col("n")), lit(0)))
        .union(far_pair_counts.select("group.email", lit(0), col("far_pairs") * sign))
    )
    counts = signed_counts.groupBy("email").agg(
        F.sum("pairs").alias("pair_count"), F.sum("far").alias("far_pair_count")
    )
    return counts.where(col("pair_count") > 0).withColumn(
        "far_share", col("far_pair_count") / col("pair_count")
    )


def compute_hops(transactions: DataFrame) -> DataFrame:
    """Return each geolocated transaction with the elapsed time and distance from the same user's previous one."""
    distance = geodesy.distance_meters(*_hop_endpoints()).alias("distance_meters")
    return _add_previous_location(transactions).select(
        "transaction_id", _group_as_email(), "previous_id", "elapsed_micros", distance
    )


def detect_impossible_travel(
    transactions: DataFrame,
    far_meters: float = FAR_METERS,
    max_speed_kmh: float = IMPOSSIBLE_KMH,
) -> DataFrame:
    """Return hops exceeding both `far_meters` and `max_speed_kmh`. Zero elapsed time counts as too fast, with a null speed."""

    def compute_speed_kmh(meters: Column) -> Column:
        return try_divide(
            meters / 1000,
            col("elapsed_micros") / timedelta_to_micros(timedelta(hours=1)),
        )

    def is_impossible(meters: Column) -> Column:
        return (meters > far_meters) & (
            (col("elapsed_micros") == 0) | (compute_speed_kmh(meters) > max_speed_kmh)
        )

    distance = col("distance_meters")
    return (
        _add_previous_location(transactions)
        .where(is_impossible(geodesy.at_most_meters(*_hop_endpoints())))
        .withColumn("distance_meters", geodesy.distance_meters(*_hop_endpoints()))
        .where(is_impossible(distance))
        .select(
            "transaction_id",
            _group_as_email(),
            "previous_id",
            distance,
            compute_speed_kmh(distance).alias("speed_kmh"),
        )
    )


def detect_new_locations(
    transactions: DataFrame, far_meters: float = FAR_METERS
) -> DataFrame:
    """Return transactions more than `far_meters` from all of their user's strictly earlier locations.

    In a grid cell no wider than `far_meters`, only a user's earliest visit can qualify, so only those
    visits need a nearest-neighbour search.
    """
    observations = get_user_observations(transactions, "transaction_id")
    locations = checkpoint(aggregate_locations(observations))
    cell = Grid.within(far_meters).cell(col("lat"), col("lon"))
    visits = locations.select(
        "group", "lat", "lon", col("first").alias("before"), cell.alias("cell")
    )
    earliest_per_cell = visits.groupBy("group", "cell").agg(
        F.min("before").alias("before")
    )
    query_points = lookup_join(
        visits, earliest_per_cell, earliest_per_cell.columns, "left_semi"
    ).drop("cell")

    new_locations = find_nearest_neighbours(query_points, locations).where(
        col("meters") > far_meters
    )
    new_locations = new_locations.select(
        "group", "lat", "lon", col("before").alias("time"), "meters"
    )
    flagged = lookup_join(observations, new_locations, ["group", "lat", "lon", "time"])
    return flagged.select(
        "transaction_id", _group_as_email(), col("meters").alias("nearest_known_meters")
    )


def estimate_home_locations(transactions: DataFrame) -> DataFrame:
    """Estimate each user's home location as the geometric median of their transactions, which is robust to outliers."""
    return compute_geometric_medians(
        filter_with_location(transactions).select(
            col("email").alias("group"), "lat", "lon"
        )
    ).select(
        _group_as_email(),
        col("weight").alias("located_rows"),
        col("median_lat").alias("home_lat"),
        col("median_lon").alias("home_lon"),
        col("mean_meters").alias("mean_distance_meters"),
    )


def detect_swapped_coordinates(
    transactions: DataFrame, near_meters: float = 50_000.0, ratio: float = 10.0
) -> DataFrame:
    """Return transactions whose latitude and longitude appear swapped, which falsely flags their users as distant.

    A row matches if it is within `near_meters` of its user's home when swapped, but more than
    `ratio * near_meters` away as stored.
    """
    lat, lon = col("lat"), col("lon")
    geolocated = transactions.where(has_location()).select(
        "transaction_id", "email", lat, lon
    )
    home = col("home_lat"), col("home_lon")
    stored_endpoints = (*get_normalized_point(), *home)
    swapped_endpoints = (normalize_latitude(lon), normalize_longitude(lat), *home)
    return (
        lookup_join(geolocated, estimate_home_locations(transactions), ["email"])
        .where(geodesy.at_least_meters(*swapped_endpoints) <= near_meters)
        .select(
            *geolocated.columns,
            geodesy.distance_meters(*stored_endpoints).alias("meters_from_home"),
            geodesy.distance_meters(*swapped_endpoints).alias("meters_if_swapped"),
        )
        .where(
            (col("meters_if_swapped") <= near_meters)
            & (col("meters_from_home") > ratio * near_meters)
        )
    )


def find_co_located_users(
    transactions: DataFrame,
    max_meters: float = 100.0,
    max_time_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return user pairs with transactions within `max_meters` and `max_time_gap`, possibly one person with two accounts."""
    return encounters(
        get_user_observations(transactions), max_meters, max_time_gap
    ).withColumnsRenamed({"a": "email_a", "b": "email_b"})


def _group_as_email() -> Column:
    return col("group").alias("email")


def _add_previous_location(transactions: DataFrame) -> DataFrame:
    history = OrderedGroups.of(
        get_user_observations(transactions, "transaction_id"),
        ["group"],
        ["time", "transaction_id"],
    )
    origin = col("origin")
    return history.previous(
        origin=struct("transaction_id", "time", "lat", "lon")
    ).rows.withColumns(
        {
            "previous_id": origin.transaction_id,
            "elapsed_micros": micros_between(origin.time, col("time")),
        }
    )


def _hop_endpoints() -> list[Column]:
    return [col(name) for name in ("origin.lat", "origin.lon", "lat", "lon")]
