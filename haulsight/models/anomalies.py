"""Journey anomaly scoring, for early detection of misrouted or lost shipments.

Each journey gets five scores, expressed in standard deviations above the baseline:

- ``sequence``: its least likely scan transition, such as a hub departure without an arrival;
- ``place``: the location on its path visited by the fewest shipments on the same route;
- ``silence``: its longest gap without a scan;
- ``duration``: its time in transit;
- ``detour``: its number of hub arrivals.

Baselines for the last three come from the route's other delivered shipments, shrunk towards a
distance-based estimate when there are few. Undelivered shipments are measured up to ``as_of``, so
their scores rise as soon as they exceed the baseline for a complete journey.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    regr_slope,
    sqrt,
    struct,
    to_json,
    var_pop,
    when,
    zeroifnull,
)

from haulsight.functions.aggregates import sums
from haulsight.functions.times import HOUR, elapsed, utc_literal
from haulsight.operators.ordered import with_previous
from haulsight.operators.skew import salted_join
from haulsight.plans.pages.records import current_records
from haulsight.plans.pages.scans import (
    ARRIVED,
    DELIVERED,
    SCAN_KEY,
    SCAN_ORDER,
    explode_events,
)
from haulsight.sources.scratch import materialize

ROUTE_COLUMNS = ("origin_city", "destination_city")
MEASURES = ("silence", "duration", "detour")

# Number of deliveries at which a route's history has the same weight as the distance-based prior.
ROUTE_PRIOR_WEIGHT = 5

# Standard deviation floor for log measures, so low-variance history doesn't flag tiny deviations.
MIN_SPREAD = 0.1

ANOMALY_THRESHOLD = 3.0


def _scan_transitions(scans: DataFrame) -> DataFrame:
    """Return each scan with the previous event type, a location-change flag and the time gap."""
    with_scan_struct = scans.withColumn("scan", struct(*SCAN_ORDER))
    transitions = with_previous(
        with_scan_struct, "before", "scan", ["shipment_id"], SCAN_ORDER
    )
    return transitions.select(
        "shipment_id",
        "event_time",
        "event_type",
        coalesce("before.event_type", lit("")).alias("type_before"),
        coalesce(col("location") != col("before.location"), lit(False)).alias("moved"),
        elapsed(col("before.event_time"), col("event_time"), HOUR).alias("gap_hours"),
    )


def _summarise_transitions(transitions: DataFrame) -> DataFrame:
    """Aggregate transitions per shipment; ``rarest_step`` is the lowest transition probability."""
    transition_keys = ["type_before", "event_type", "moved"]
    probability = col("count") / F.sum("count").over(Window.partitionBy("type_before"))
    probabilities = (
        transitions.groupBy(*transition_keys)
        .count()
        .select(*transition_keys, probability.alias("chance"))
    )
    return (
        salted_join(transitions, probabilities, transition_keys, "inner")
        .groupBy("shipment_id")
        .agg(
            count("*").alias("scans"),
            bool_or(col("event_type") == DELIVERED).alias("delivered"),
            count_if(col("event_type") == ARRIVED).alias("arrivals"),
            F.min("event_time").alias("first_scan"),
            F.max("event_time").alias("last_scan"),
            F.max("gap_hours").alias("longest_gap"),
            F.min("chance").alias("rarest_step"),
        )
    )


def _location_rarity(scans: DataFrame, records: DataFrame) -> DataFrame:
    """Return each shipment's lowest location frequency, relative to the highest on its route."""
    stops = scans.select("shipment_id", "location").dropna().distinct()
    visits = materialize(
        stops.join(records.select("shipment_id", "route"), "shipment_id")
    )
    location_keys = ["route", "location"]
    frequency = col("count") / F.max("count").over(Window.partitionBy("route"))
    frequencies = (
        visits.groupBy(*location_keys)
        .count()
        .select(*location_keys, frequency.alias("chance"))
    )
    with_frequency = salted_join(visits, frequencies, location_keys, "inner")
    return with_frequency.groupBy("shipment_id").agg(
        F.min("chance").alias("rarest_place")
    )


def _probability_to_z_score(probability_col: str) -> Column:
    """Convert a probability p to a z-score using p = exp(-z * z / 2)."""
    return zeroifnull(sqrt(2 * log(1 / col(probability_col))))


def _with_measures(journeys: DataFrame, as_of: datetime) -> DataFrame:
    last_scan = col("last_scan")
    end_time = greatest(last_scan, when(~col("delivered"), utc_literal(as_of)))
    return journeys.withColumns(
        {
            "length": log1p(when(col("distance_km") >= 0, col("distance_km"))),
            "silence": log1p(
                greatest("longest_gap", elapsed(last_scan, end_time, HOUR))
            ),
            "duration": log1p(elapsed(col("first_scan"), end_time, HOUR)),
            "detour": log1p("arrivals"),
        }
    )


def _standardise_by_route_length(journeys: DataFrame) -> DataFrame:
    """Replace each measure with its standardised residual from a regression on route length."""
    length = col("length")
    moments = [
        struct(avg(name), var_pop(name), regr_slope(name, length)) for name in MEASURES
    ]
    baseline_stats = journeys.filter("delivered").agg(
        avg(length), var_pop(length), *moments
    )
    mean_length, length_variance, *fits = baseline_stats.first()
    centred_length = zeroifnull(length - lit(mean_length))
    standardised = {}
    for name, fit in zip(MEASURES, fits):
        mean, variance, slope = (value or 0.0 for value in fit)
        residual_std = (
            max(variance - slope**2 * (length_variance or 0.0), MIN_SPREAD**2) ** 0.5
        )
        standardised[name] = (col(name) - mean - slope * centred_length) / residual_std
    return journeys.withColumns(standardised)


def _subtract_route_baseline(journeys: DataFrame) -> DataFrame:
    """Subtract the smoothed leave-one-out mean of the route's deliveries, flooring at zero."""
    peer_stats = struct(count("*").alias("size"), *sums(*MEASURES))
    route_stats = (
        journeys.filter("delivered").groupBy("route").agg(peer_stats.alias("peers"))
    )
    is_delivered = col("delivered").cast("int")

    def subtract_baseline(name: str) -> Column:
        peer_sum = zeroifnull(col(f"peers.{name}")) - is_delivered * col(name)
        baseline = peer_sum / (
            zeroifnull(col("peers.size")) - is_delivered + ROUTE_PRIOR_WEIGHT
        )
        return greatest(col(name) - baseline, lit(0.0))

    with_route_stats = salted_join(journeys, route_stats, ["route"], "left")
    return with_route_stats.withColumns(
        {name: subtract_baseline(name) for name in MEASURES}
    )


def score_journey_anomalies(pages: DataFrame, as_of: datetime) -> DataFrame:
    """Return five anomaly scores per scanned shipment, with the highest as ``oddness``.

    For shipments flagged as anomalous, ``main_reason`` names the highest score.
    """
    record_cols = [*ROUTE_COLUMNS, "distance_km"]
    events = materialize(explode_events(pages, *record_cols))
    records = current_records(events, *record_cols).withColumn(
        "route", to_json(struct(*ROUTE_COLUMNS))
    )
    scans = events.select(*SCAN_KEY).dropna(subset=["event_time", "event_type"])
    journeys = (
        _summarise_transitions(materialize(_scan_transitions(scans.distinct())))
        .join(records, "shipment_id")
        .join(_location_rarity(scans, records), "shipment_id", "left")
    )
    residuals = _subtract_route_baseline(
        _standardise_by_route_length(materialize(_with_measures(journeys, as_of)))
    )
    scored = residuals.withColumns(
        {
            "sequence": _probability_to_z_score("rarest_step"),
            "place": _probability_to_z_score("rarest_place"),
        }
    )
    score_names = ("sequence", "place", *MEASURES)
    top_score = greatest(
        *[
            struct(col(name).alias("score"), lit(name).alias("name"))
            for name in score_names
        ]
    )
    is_anomaly = top_score["score"] >= ANOMALY_THRESHOLD
    return scored.select(
        "shipment_id",
        *ROUTE_COLUMNS,
        "scans",
        "delivered",
        *[col(name).alias(f"{name}_score") for name in score_names],
        top_score["score"].alias("oddness"),
        is_anomaly.alias("is_odd"),
        when(is_anomaly, top_score["name"]).alias("main_reason"),
    )
