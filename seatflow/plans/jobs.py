"""Job entry points: each reads the raw inputs below ``data_dir`` and returns
one report or table as a lazy DataFrame.

The stored tables a job needs are derived from the raw inputs by the batch
load (``build_stored``) as of ``as_of``, so the work of every job grows with
the data it is given. Callers act on the result (write, count, collect a
small report). Jobs whose result is kept, such as rejects, new snapshots and
recorded quotes, write it as a table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatflow.operators import analytics as A
from seatflow.operators import cube, forecast, matching, monitoring, replay, validation
from seatflow.operators import ingest as I
from seatflow.operators import lookups as L
from seatflow.operators import merge as M
from seatflow.operators import pricing as P
from seatflow.operators import quality as Q
from seatflow.operators import sketches as K
from seatflow.plans.stored import facts, materialized_stored
from seatflow.session import configure_session, scratch_path
from seatflow.sources import uploads
from seatflow.sources.inputs import read_inputs


def _stored(spark: SparkSession, data_dir: str, as_of=None):
    return materialized_stored(spark, data_dir, as_of)


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """df, written as a table to a fresh folder below the shared one and read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------ loads and ingest


def unpack_feed_files(spark, data_dir):
    """The records of all readable feed files that are held whole in the table feed_files."""
    configure_session(spark)
    return uploads.unpack_feed_files(spark.read.parquet(f"{data_dir}/feed_files.parquet"))


def constraint_violations(spark, data_dir):
    """Raw records and the constraints of the stored tables that each would break."""
    inputs = read_inputs(spark, data_dir)
    return validation.constraint_violations(inputs.routes, inputs.operators, inputs.schedules, inputs.occupancy)


def load_routes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The stored routes table from the route metadata file."""
    return _stored(spark, data_dir, as_of).routes


def load_operators(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The stored operators table from the operator metadata file."""
    return _stored(spark, data_dir, as_of).operators


def ingest_schedules(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The stored schedules table: one validated row per schedule id."""
    return _stored(spark, data_dir, as_of).schedules.select(*I.SCHEDULE_COLUMNS)


def ingest_occupancy(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The stored occupancy table: every cleaned, validated snapshot record."""
    return _stored(spark, data_dir, as_of).occupancy.select(*I.OCCUPANCY_COLUMNS)


def _schedule_ingest(spark, data_dir, as_of=None):
    inputs = read_inputs(spark, data_dir)
    stored = _stored(spark, data_dir, as_of)
    return I.ingest_schedules(inputs.schedules, stored.routes, stored.operators, as_of)


def quarantine_schedules(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Schedule feed records not stored, with every reason."""
    return _as_table(_schedule_ingest(spark, data_dir, as_of).rejects, "rejected-schedules")


def _occupancy_ingest(spark, data_dir, as_of=None):
    inputs = read_inputs(spark, data_dir)
    return I.ingest_occupancy(inputs.occupancy, _stored(spark, data_dir, as_of).schedules, as_of)


def quarantine_occupancy(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Occupancy feed records not stored, with every rule they break."""
    return _as_table(_occupancy_ingest(spark, data_dir, as_of).rejects, "rejected-occupancy")


# ------------------------------------------------------------------ analytics


def occupancy_facts(spark, data_dir, route_id=None, date=None, seat_type=None):
    """Stored snapshots joined to their schedules, optionally filtered."""
    return A.occupancy_facts(_stored(spark, data_dir), route_id, date, seat_type)


def occupancy_stats(spark, data_dir, route_id=None, date=None, seat_type=None):
    """One summary row of occupancy and fares."""
    return A.occupancy_stats(_stored(spark, data_dir), route_id, date, seat_type)


def occupancy_stats_by_route(spark, data_dir):
    """How full each route is and at what fares."""
    return A.occupancy_stats_by_route(_stored(spark, data_dir))


def route_statistics(spark, data_dir, as_of=None, days_back=7):
    """Per route, recent active schedules and their occupancy."""
    return A.route_statistics(_stored(spark, data_dir, as_of), as_of, days_back)


def route_popularity_recent(spark, data_dir, as_of=None, days_back=30):
    """Per route, the capped mean rate of recently loaded snapshots."""
    return A.route_popularity_recent(_stored(spark, data_dir, as_of), as_of, days_back)


def route_popularity_score(spark, data_dir):
    """Per route, a popularity score from the mean and spread of its rates."""
    return A.route_popularity_score(_stored(spark, data_dir))


def system_summary(spark, data_dir, as_of=None):
    """One row of system totals."""
    return A.system_summary(_stored(spark, data_dir, as_of), as_of)


def freshness_report(spark, data_dir, as_of=None, days=7):
    """How fresh the stored occupancy is."""
    return A.freshness_report(_stored(spark, data_dir, as_of).occupancy, as_of, days)


def recent_history(spark, data_dir, n=50):
    """The newest stored snapshots per route and seat type."""
    return A.recent_history(_stored(spark, data_dir), n)


def latest_snapshot(spark, data_dir):
    """The newest stored snapshot per schedule and seat type."""
    return A.latest_snapshot(_stored(spark, data_dir).occupancy)


def occupancy_histogram(spark, data_dir, route_id=None):
    """Snapshots over ten occupancy-rate bands."""
    return A.occupancy_histogram(_stored(spark, data_dir), route_id)


def seat_type_breakdown(spark, data_dir):
    """Occupancy and fares per seat type."""
    return A.seat_type_breakdown(_stored(spark, data_dir).occupancy)


def peak_hours(spark, data_dir):
    """Occupancy by UTC departure hour."""
    return A.peak_hours(_stored(spark, data_dir))


def route_daily_trend(spark, data_dir):
    """Per route and service date: schedules, snapshots, means."""
    return A.route_daily_trend(_stored(spark, data_dir))


def revenue_by_route_hour_weekday(spark, data_dir):
    """Estimated revenue per route, weekday and hour."""
    return A.revenue_by_route_hour_weekday(_stored(spark, data_dir))


def demand_by_weekday_hour(spark, data_dir):
    """Network-wide occupancy, seats sold and revenue by departure weekday and hour."""
    return A.demand_by_weekday_hour(_stored(spark, data_dir))


def revenue_per_km(spark, data_dir):
    """Estimated revenue per route and per kilometre."""
    return A.revenue_per_km(_stored(spark, data_dir))


def route_profile(spark, data_dir):
    """Busiest hour, fare range, schedule count and service dates per route."""
    return A.route_profile(_stored(spark, data_dir))


def schedules_by_time_of_day(spark, data_dir, start_hour=6, end_hour=10, origin=None, destination=None):
    """Active schedules departing in a time-of-day window."""
    return A.schedules_by_time_of_day(_stored(spark, data_dir), start_hour, end_hour, origin, destination)


def lead_time_fill(spark, data_dir):
    """Average occupancy per route by lead time before departure."""
    return A.lead_time_fill(_stored(spark, data_dir))


def fare_outliers(spark, data_dir):
    """Snapshots with outlying fares for their route and seat type."""
    return A.fare_outliers(_stored(spark, data_dir))


def operator_occupancy(spark, data_dir):
    """Occupancy, fares and revenue per operator."""
    return A.operator_occupancy(_stored(spark, data_dir))


def routes_per_operator(spark, data_dir):
    """Routes and schedules run by each operator."""
    return A.routes_per_operator(_stored(spark, data_dir))


def routes_ranked_30d(spark, data_dir, as_of=None, days=30):
    """Routes ranked by average occupancy over recent service days."""
    return A.routes_ranked_30d(_stored(spark, data_dir, as_of), as_of, days)


def booking_pace(spark, data_dir):
    """Seat sales between successive snapshots."""
    return A.booking_pace(_stored(spark, data_dir).occupancy)


# ------------------------------------------------------------------ pricing


def _requests(spark, data_dir):
    return read_inputs(spark, data_dir).quote_requests


def invalid_quote_requests(spark, data_dir):
    """Quote requests that cannot be priced, with every reason."""
    return P.invalid_quote_requests(_requests(spark, data_dir), _stored(spark, data_dir).routes)


def quote_fares(spark, data_dir):
    """The served quote for every valid request."""
    return P.quote_fares(_requests(spark, data_dir), _stored(spark, data_dir))


def record_quotes(spark, data_dir):
    """Served quotes in the pricing-results layout, unrounded."""
    return _as_table(P.pricing_results(_requests(spark, data_dir), _stored(spark, data_dir)), "pricing-results")


def suggest_fares(spark, data_dir):
    """The model formula for every request on a stored route."""
    return P.suggest_fares(_requests(spark, data_dir), _stored(spark, data_dir)).select(*P.MODEL_COLUMNS)


def reprice_latest_snapshots(spark, data_dir, as_of=None):
    """A model-formula fare for every schedule and seat type still to depart."""
    return P.reprice_latest_snapshots(_stored(spark, data_dir, as_of), as_of)


def formula_comparison(spark, data_dir):
    """Quote formula against model formula on the same requests."""
    return P.formula_comparison(_requests(spark, data_dir), _stored(spark, data_dir))


# ------------------------------------------------------------------ quality


def batch_quality_issues(spark, data_dir, as_of=None):
    """One data-quality log row per failing batch rule."""
    inputs = read_inputs(spark, data_dir)
    return _as_table(Q.batch_quality_issues(inputs.schedules, inputs.occupancy, as_of), "quality-log")


def quality_issue_summary(spark, data_dir, as_of=None, days_back=7):
    """Recent logged issues per type with a severity."""
    stored = _stored(spark, data_dir, as_of)
    return Q.quality_issue_summary(read_inputs(spark, data_dir).quality_log, stored.occupancy, as_of, days_back)


def quality_report(spark, data_dir, as_of=None, days_back=7):
    """One data-quality report over a recent window."""
    stored = _stored(spark, data_dir, as_of)
    return Q.quality_report(read_inputs(spark, data_dir).quality_log, stored.occupancy, as_of, days_back)


def data_quality_metrics(spark, data_dir):
    """Daily issue counts per type and their share of the day."""
    return Q.data_quality_metrics(read_inputs(spark, data_dir).quality_log)


def unresolved_issue_backlog(spark, data_dir, as_of=None):
    """Issues still open at a point in time."""
    return Q.unresolved_issue_backlog(read_inputs(spark, data_dir).quality_log, as_of)


def issue_resolution_times(spark, data_dir):
    """How long issues take to resolve, per type."""
    return Q.issue_resolution_times(read_inputs(spark, data_dir).quality_log)


def file_quality_scorecard(spark, data_dir, as_of=None):
    """Per occupancy feed file: records read, repeated, stored and rejected."""
    raw = read_inputs(spark, data_dir).occupancy
    return Q.file_quality_scorecard(raw, _occupancy_ingest(spark, data_dir, as_of).tagged)


def late_arrivals(spark, data_dir, lateness_hours=48):
    """Occupancy files carrying snapshots that landed late."""
    return Q.late_arrivals(read_inputs(spark, data_dir).occupancy, lateness_hours)


def duplicate_deliveries(spark, data_dir):
    """Feed files with records delivered more than once."""
    inputs = read_inputs(spark, data_dir)
    return Q.duplicate_deliveries(inputs.schedules, inputs.occupancy)


def republished_schedules(spark, data_dir):
    """Schedules sent in more than one file."""
    return Q.republished_schedules(read_inputs(spark, data_dir).schedules)


def occupancy_before_schedule(spark, data_dir, as_of=None):
    """Stored snapshots whose schedule landed after them."""
    return Q.occupancy_before_schedule(_stored(spark, data_dir, as_of))


def orphan_records(spark, data_dir, as_of=None):
    """Feed records whose foreign keys point to no stored parent."""
    inputs = read_inputs(spark, data_dir)
    return Q.orphan_records(inputs.schedules, inputs.occupancy, _stored(spark, data_dir, as_of))


def operator_feed_quality(spark, data_dir, as_of=None):
    """Per operator: schedule records and snapshots stored and set aside, by rule."""
    inputs = read_inputs(spark, data_dir)
    stored = _stored(spark, data_dir, as_of)
    tagged_schedules = I.tag_schedules(inputs.schedules, stored.routes, stored.operators)
    tagged_occupancy = I.tag_occupancy(inputs.occupancy, stored.schedules)
    return Q.operator_feed_quality(tagged_schedules, stored, tagged_occupancy)


def quality_dimension_scores(spark, data_dir, as_of=None):
    """Completeness, accuracy, consistency, timeliness and outlier scores."""
    inputs = read_inputs(spark, data_dir)
    return Q.quality_dimension_scores(inputs.schedules, inputs.occupancy, inputs.quality_log, _stored(spark, data_dir, as_of))


def missing_feed_days(spark, data_dir):
    """Per feed and depot: the days on which no file came."""
    inputs = read_inputs(spark, data_dir)
    return monitoring.missing_feed_days(inputs.schedules, inputs.occupancy)


def quality_issue_spikes(spark, data_dir):
    """Days with far more issues of a type than on the same weekday before."""
    return monitoring.quality_issue_spikes(read_inputs(spark, data_dir).quality_log)


def quality_issue_listing(spark, data_dir, issue_type=None, severity=None, resolved=False):
    """Logged issues by type, severity and state."""
    return monitoring.quality_issue_listing(read_inputs(spark, data_dir).quality_log, issue_type, severity, resolved)


def duplicate_master_data(spark, data_dir, as_of=None, max_edits=1):
    """Operators and routes that were probably entered twice."""
    return matching.duplicate_master_data(upsert_operators(spark, data_dir, as_of), upsert_routes(spark, data_dir, as_of), max_edits)


# ------------------------------------------------------------------ lookups and merges


def schedule_search(spark, data_dir, route_id=None, operator_id=None, date=None, from_time=None, to_time=None):
    """Active schedules by route, operator, service date and time of departure."""
    return L.schedule_search(_stored(spark, data_dir), route_id, operator_id, date, from_time, to_time)


def route_by_id(spark, data_dir, route_ids=(1001, 1002, 99999)):
    """Stored routes looked up by id."""
    return L.route_by_id(_stored(spark, data_dir).routes, route_ids)


def active_operators(spark, data_dir, skip=0, limit=100):
    """One page of active stored operators."""
    return L.active_operators(_stored(spark, data_dir).operators, skip, limit)


def route_listing(spark, data_dir, page=1, size=100):
    """One page of stored routes with the page count."""
    return L.route_listing(_stored(spark, data_dir).routes, page, size)


def schedules_for_route(spark, data_dir, route_id=1001, date="2024-05-29", skip=0, limit=100):
    """Active schedules of one route on one service date."""
    return L.schedules_for_route(_stored(spark, data_dir), route_id, date, skip, limit)


def schedule_with_occupancy(spark, data_dir, schedule_id=None):
    """Each stored schedule with its snapshots nested in time order."""
    return L.schedule_with_occupancy(_stored(spark, data_dir), schedule_id)


def schedule_occupancy_summary(spark, data_dir):
    """The flat schedule-occupancy view."""
    return L.schedule_occupancy_summary(_stored(spark, data_dir))


def upsert_routes(spark, data_dir, as_of=None):
    """The routes snapshot after applying route change requests."""
    return _as_table(M.upsert_routes(_stored(spark, data_dir, as_of).routes, read_inputs(spark, data_dir).route_changes), "routes")


def upsert_operators(spark, data_dir, as_of=None):
    """The operators snapshot after applying operator change requests."""
    return _as_table(M.upsert_operators(_stored(spark, data_dir, as_of).operators, read_inputs(spark, data_dir).operator_changes), "operators")


# ------------------------------------------------------------------ forecasts and replays


def occupancy_cube(spark, data_dir):
    """Occupancy and fares for every mix of route, date and seat type, written as a table."""
    return _as_table(cube.occupancy_cube(_stored(spark, data_dir)), "occupancy-cube")


def demand_forecast(spark, data_dir, as_of=None):
    """The occupancy of later snapshots, forecast from those before as_of."""
    return forecast.demand_forecast(_stored(spark, data_dir), as_of)


def pricing_backtest(spark, data_dir):
    """Per route: what past sales earned, and would have earned at the model's fares."""
    return replay.pricing_backtest(_stored(spark, data_dir))


def quotes_at_request_time(spark, data_dir):
    """Quotes from the history that had landed when each was asked."""
    return replay.quotes_at_request_time(read_inputs(spark, data_dir).quote_requests, _stored(spark, data_dir))


def pricing_history(spark, data_dir, as_of=None, days_back=30, route_id=None):
    """Recorded quotes of the last days, of one route or of all."""
    quotes = P.recorded_quotes(read_inputs(spark, data_dir).quote_requests, _stored(spark, data_dir, as_of))
    return P.pricing_history(_as_table(quotes, "recorded-quotes"), as_of, days_back, route_id)


# ------------------------------------------------------------------ sketches


def approx_distinct_schedules_by_route(spark, data_dir):
    """Estimated distinct schedules with snapshots per route."""
    return K.approx_distinct_schedules_by_route(facts(_stored(spark, data_dir)))


def approx_fare_quantiles(spark, data_dir):
    """Approximate median and 95th-percentile fares."""
    return K.approx_fare_quantiles(facts(_stored(spark, data_dir)))


def heavy_hitter_schedules(spark, data_dir):
    """Schedules dominating the raw occupancy feed."""
    return K.heavy_hitter_schedules(read_inputs(spark, data_dir).occupancy)


# ------------------------------------------------------------------ batch load


def etl_batch_run(spark, data_dir, as_of=None):
    """Run the whole batch load; per-feed counts read, stored and set aside.

    Every table, the rejects and the issue log are written to a fresh folder
    below the shared one.
    """
    from seatflow.plans.batch import run_batch_load

    inputs = read_inputs(spark, data_dir)
    raw = (inputs.routes, inputs.operators, inputs.schedules, inputs.occupancy)
    return run_batch_load(spark, *raw, scratch_path(spark, "batch-load"), as_of)


def sql_route_functions(spark, data_dir, as_of=None):
    """Register the SQL surface and call both route functions for every route."""
    from seatflow.plans.sql import register_sql, route_functions_for_all_routes

    register_sql(spark, _stored(spark, data_dir, as_of), read_inputs(spark, data_dir).quality_log, as_of)
    return route_functions_for_all_routes(spark)
