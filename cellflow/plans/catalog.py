"""Query functions of ``(spark, folder)``: read the folder's tables, return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import cleaning, network, population, quality, subscriber
from cellflow.plans.inputs import Inputs
from cellflow.schemas import ANCHOR_COLUMNS, LOCATED_COLUMNS, TRIP_COLUMNS, VISIT_COLUMNS
from cellflow.session import materialize


def validate_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Every signaling row with the first reason it is unusable (or null)."""
    return cleaning.validate(Inputs(spark, folder).signals)


def deduplicate_signals(spark: SparkSession, folder: str) -> DataFrame:
    """One record per subscriber, time and cell: the smallest record_id."""
    return Inputs(spark, folder).deduplicated


def locate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every row at a cell with known coordinates, with position and zone."""
    i = Inputs(spark, folder)
    out = cleaning.locate(i.signals, i.cell_dim)
    return out.select("record_id", "subscriber_id", "ts", "cell_id", "event_type", "lon", "lat", "zone_id")


def unknown_cell_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose cell is missing from the inventory."""
    i = Inputs(spark, folder)
    return cleaning.unknown_cell_records(i.signals, i.cells)


def assign_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell with the zone containing it."""
    return Inputs(spark, folder).cell_zones


def remove_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, deduplicated, located records without isolated position spikes."""
    return Inputs(spark, folder).drift_free.select(*LOCATED_COLUMNS)


def suppress_ping_pong(spark: SparkSession, folder: str) -> DataFrame:
    """Drift-free records with short bounces replaced by the real cell."""
    return Inputs(spark, folder).ping_pong.select(*LOCATED_COLUMNS, "orig_cell_id", "is_bounce")


def clean_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The full cleaning chain."""
    return Inputs(spark, folder).clean.select(*LOCATED_COLUMNS)


def cell_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of clean records at one cell."""
    return Inputs(spark, folder).visits.select(*VISIT_COLUMNS)


def detect_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of at least 15 minutes."""
    return Inputs(spark, folder).stays.select(*VISIT_COLUMNS)


def extract_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between consecutive stays at different cells."""
    return Inputs(spark, folder).trips.select(*TRIP_COLUMNS)


def od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and distinct travellers per origin and destination zone."""
    return population.od_matrix(Inputs(spark, folder).trips)


def pseudonymize_subscribers(spark: SparkSession, folder: str, secret: str = "sK3y-2024") -> DataFrame:
    """Every row with subscriber_id replaced by a keyed SHA-256 pseudonym."""
    return cleaning.pseudonymize(Inputs(spark, folder).signals, secret)


def keep_active(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers seen on at least 7 dates with at least 50 records."""
    return cleaning.keep_active(Inputs(spark, folder).deduplicated)


def step_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, time and speed from each clean record to the previous one."""
    return Inputs(spark, folder).steps.select(
        "record_id", "subscriber_id", "ts", "cell_id", "step_m", "step_us", "speed_kmh"
    )


def positions_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's latest recent record at every whole hour."""
    return Inputs(spark, folder).positions


def home_work(spark: SparkSession, folder: str) -> DataFrame:
    """Home and workplace cells per subscriber, written as a table."""
    from cellflow.plans import jobs
    return jobs.anchors_table(spark, Inputs(spark, folder).stays, _out(spark, "anchors")).select(*ANCHOR_COLUMNS)


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's three cells with most stay time."""
    return subscriber.top_locations(Inputs(spark, folder).stays)


def mobility_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct places, radius of gyration and location entropy per subscriber."""
    return subscriber.mobility_metrics(Inputs(spark, folder).stays)


def daily_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of daily movement patterns."""
    return subscriber.daily_chains(Inputs(spark, folder).stays)


def od_matrix_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix by hour of departure."""
    return population.od_matrix(Inputs(spark, folder).trips, bucket_s=3600)


def od_district_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix between districts by weekday or weekend."""
    i = Inputs(spark, folder)
    return population.od_district_matrix(i.trips, i.zones)


def od_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix by trip purpose."""
    i = Inputs(spark, folder)
    return population.od_by_purpose(i.trips, i.anchors)


def commute_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Home-to-work flows between zones with mean distance."""
    i = Inputs(spark, folder)
    return population.commute_matrix(i.anchors, i.cell_dim)


def zone_population(spark: SparkSession, folder: str) -> DataFrame:
    """Present subscribers and census-scaled estimate per zone and hour."""
    i = Inputs(spark, folder)
    return population.zone_population(i.positions, i.anchors, i.zones)


def cell_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly records and subscribers at cell, zone, district and network level."""
    i = Inputs(spark, folder)
    return population.cell_load(i.located, i.cell_zones)


def cell_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between consecutive cell visits with their share per origin cell."""
    return population.cell_transitions(Inputs(spark, folder).visits)


def suppress_small_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The zone-to-zone matrix without rows of fewer than 15 subscribers."""
    return population.suppress_small_counts(population.od_matrix(Inputs(spark, folder).trips))


def night_population_vs_census(spark: SparkSession, folder: str) -> DataFrame:
    """Detected residents against census population per zone."""
    i = Inputs(spark, folder)
    return population.night_population_vs_census(i.anchors, i.zones)


def zone_dwell_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Person-hours in stays per zone and date."""
    return population.zone_dwell_hours(Inputs(spark, folder).stays)


def trip_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trip distance distribution by weekday or weekend."""
    return population.trip_distance_histogram(Inputs(spark, folder).trips)


def trip_duration_by_od(spark: SparkSession, folder: str) -> DataFrame:
    """Travel time statistics per zone pair."""
    return population.trip_duration_by_od(Inputs(spark, folder).trips)


def commute_time_by_home_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Morning commute time per home zone."""
    i = Inputs(spark, folder)
    return population.commute_time_by_home_zone(i.trips, i.anchors)


def zone_inflow_outflow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly arrivals and departures per zone."""
    return population.zone_inflow_outflow_hourly(Inputs(spark, folder).trips)


def home_relocation(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber-weeks whose home zone changed."""
    return subscriber.home_relocation(Inputs(spark, folder).stays)


def visitors_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visitors per zone."""
    i = Inputs(spark, folder)
    return population.visitors_by_zone(i.clean, i.table("subscribers"))


def segment_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity by customer segment and event type."""
    i = Inputs(spark, folder)
    return population.segment_activity_daily(i.deduplicated, i.table("subscribers"))


def subscriber_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subscriber and day with activity and distance."""
    return subscriber.subscriber_daily_summary(Inputs(spark, folder).steps)


def trip_tours(spark: SparkSession, folder: str) -> DataFrame:
    """Home-based tours."""
    i = Inputs(spark, folder)
    return subscriber.trip_tours(i.trips, i.anchors)


def rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-quality counts by arrival date."""
    i = Inputs(spark, folder)
    return quality.rejects_summary(i.signals, i.deduplicated)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay bands per event date."""
    return quality.late_arrival_report(Inputs(spark, folder).signals)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered and double-logged records per day."""
    return quality.duplicate_report(Inputs(spark, folder).signals)


def unknown_cells_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cells in traffic but missing from the inventory."""
    i = Inputs(spark, folder)
    unknown = cleaning.unknown_cell_records(i.deduplicated, i.cells)
    return quality.unknown_cells_report(unknown, i.table("cell_updates"))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: longest silence, active hours and span."""
    return subscriber.observation_gaps(Inputs(spark, folder).deduplicated_bucketed)


def cell_peak_hours_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest cells per day by peak-hour subscribers."""
    return network.cell_peak_hours_topk(Inputs(spark, folder).located)


def cell_handover_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring cells from quick successive records."""
    i = Inputs(spark, folder)
    located = cleaning.locate(i.deduplicated_bucketed, i.cell_dim)
    return network.cell_handover_pairs(located, i.cell_dim)


def cell_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of the handover neighbour graph."""
    return network.cell_graph_components(cell_handover_pairs(spark, folder))


def zone_activity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-hours far from the usual level of their hour of the week."""
    return population.zone_activity_anomalies(zone_population(spark, folder))


def approx_distinct_subscribers_zone_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct subscribers per zone and date."""
    return population.approx_distinct_subscribers_zone_day(Inputs(spark, folder).clean)


def approx_trip_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of trip distance per origin zone."""
    return population.approx_trip_distance_quantiles(Inputs(spark, folder).trips)


def home_detection_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Detected home zones against the zones reported in the travel survey."""
    from cellflow.operators import models
    i = Inputs(spark, folder)
    return models.home_detection_validation(i.anchors, i.table("travel_survey"))


def _out(spark: SparkSession, name: str) -> str:
    from cellflow.session import scratch_path
    return scratch_path(spark, name)


def ingest_signals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records stored by event date, invalid rows quarantined."""
    from cellflow.plans import jobs
    return jobs.ingest_signals_daily(spark, Inputs(spark, folder).signals, _out(spark, "signals_daily"),
                                     _out(spark, "signals_rejects"))


def ingest_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy probe lines parsed into records, bad lines quarantined."""
    from cellflow.plans import jobs
    i = Inputs(spark, folder)
    return jobs.ingest_feed_lines(spark, i.table("feed_lines"), i.cells, _out(spark, "feed_records"),
                                  _out(spark, "feed_rejects"))


def unified_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records and the parsed legacy feed merged and deduplicated."""
    from cellflow.plans import jobs
    i = Inputs(spark, folder)
    return jobs.unified_signals(spark, i.signals, i.table("feed_lines"), i.cells, _out(spark, "unified"))


def stays_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stays table, written once by start date."""
    from cellflow.plans import jobs
    i = Inputs(spark, folder)
    return jobs.stays_table(spark, i.signals, i.cells, i.zones, _out(spark, "stays"))


def od_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published zone-to-zone trip matrix."""
    from cellflow.plans import jobs
    i = Inputs(spark, folder)
    return jobs.od_matrix_job(spark, i.signals, i.cells, i.zones, _out(spark, "od_published"))


def population_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly census-scaled population per zone, written by date."""
    from cellflow.plans import jobs
    i = Inputs(spark, folder)
    return jobs.population_by_hour_job(spark, i.signals, i.cells, i.zones, _out(spark, "population"))


def cell_inventory_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The cell inventory after the change log."""
    from cellflow.plans import jobs
    i = Inputs(spark, folder)
    return jobs.cell_inventory_merge(spark, i.cells, i.table("cell_updates"), _out(spark, "cells_current"))


def cell_inventory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned cell inventory with validity intervals."""
    from cellflow.operators import inventory
    i = Inputs(spark, folder)
    return inventory.cell_inventory_history(i.cells, i.table("cell_updates"))


def locate_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records located by the cell version valid at their time."""
    from cellflow.operators import inventory
    i = Inputs(spark, folder)
    history = inventory.cell_inventory_history(i.cells, i.table("cell_updates"))
    return inventory.locate_as_of(i.deduplicated, history, i.zones)


class _StreamRun:
    """Folders of one streaming run: the clean record table and per-query sinks."""

    def __init__(self, spark: SparkSession, folder: str):
        from cellflow.session import scratch_path
        from cellflow.sources.tables import table_path
        from cellflow.streaming import jobs as streams
        self.spark = spark
        self.base = scratch_path(spark, "stream")
        self.signals_path = table_path(folder, "signals")
        self.inputs = Inputs(spark, folder)
        self.streams = streams
        self.clean_path = f"{self.base}/clean"

    def clean(self) -> DataFrame:
        return self.streams.run_clean(self.spark, self.signals_path, self.inputs.cell_dim, self.clean_path,
                                      f"{self.base}/ckpt/clean")

    def sink(self, name: str) -> tuple[str, str]:
        return f"{self.base}/{name}", f"{self.base}/ckpt/{name}"


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The record stream validated, deduplicated and located as it arrives."""
    return _StreamRun(spark, folder).clean()


def stream_zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct subscribers per zone in hourly windows of the clean stream."""
    run = _StreamRun(spark, folder)
    run.clean()
    return run.streams.windowed_counts(spark, run.clean_path, *run.sink("zone_activity"))


def live_zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Raw record stream to hourly zone activity, restart-safe."""
    return stream_zone_activity(spark, folder)


def stream_zone_activity_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct subscribers per zone in sliding hourly windows every 15 minutes."""
    run = _StreamRun(spark, folder)
    run.clean()
    return run.streams.windowed_counts(spark, run.clean_path, *run.sink("zone_sliding"), slide="15 minutes",
                                       exact=False)


def stream_cell_load_alerts(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Five-minute windows in which a cell sees at least ``threshold`` distinct subscribers."""
    from pyspark.sql import functions as F
    run = _StreamRun(spark, folder)
    run.clean()
    counts = run.streams.windowed_counts(spark, run.clean_path, *run.sink("cell_load"), key="cell_id",
                                         window="5 minutes")
    return counts.where(F.col("n_subscribers") >= threshold).select(
        "window_start", "cell_id", "n_subscribers", "n_records"
    )


def stream_cell_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per subscriber and cell, closed after an hour without records."""
    run = _StreamRun(spark, folder)
    run.clean()
    return run.streams.cell_sessions(spark, run.clean_path, *run.sink("sessions"))


def stream_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's latest known cell, kept by upsert from the stream."""
    run = _StreamRun(spark, folder)
    run.clean()
    return run.streams.last_seen(spark, run.clean_path, *run.sink("last_seen"))


def stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records arriving too late for the live jobs, per hour of arrival."""
    run = _StreamRun(spark, folder)
    return run.streams.late_records(spark, run.signals_path, *run.sink("late"))


def live_zone_moves(spark: SparkSession, folder: str) -> DataFrame:
    """People moving between zones each hour, from the record stream."""
    run = _StreamRun(spark, folder)
    return run.streams.live_zone_moves(spark, run.signals_path, run.inputs.cell_dim, *run.sink("zone_moves"))


def zone_flow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Zones ranked by PageRank in the trip flow network."""
    from cellflow.operators import flows
    return flows.zone_flow_pagerank(population.od_matrix(Inputs(spark, folder).trips))


def od_expansion_ipf(spark: SparkSession, folder: str) -> DataFrame:
    """The trip matrix scaled to census population margins."""
    from cellflow.operators import flows
    i = Inputs(spark, folder)
    return flows.od_expansion_ipf(population.od_matrix(i.trips), i.zones)


def next_zone_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber next-zone model scored on the last week."""
    from cellflow.operators import models
    return models.next_zone_predictor(Inputs(spark, folder).stays)


def iot_device_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Machine devices told from phones by their signaling behaviour."""
    from cellflow.operators import models
    i = Inputs(spark, folder)
    return models.iot_device_classifier(i.deduplicated_bucketed, i.table("subscribers"))


def commute_mode_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Commute mode predicted for every commuter, trained on survey answers."""
    from cellflow.operators import models
    i = Inputs(spark, folder)
    return models.commute_mode_classifier(i.trips, i.anchors, models.survey_modes(i.table("travel_survey")))


def od_matrix_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per zone pair split by commute mode, learnt from the commuter panel."""
    from cellflow.operators import models
    i = Inputs(spark, folder)
    modes = models.commute_mode_classifier(i.trips, i.anchors, models.panel_modes(i.table("commute_panel")))
    return population.od_by_mode(i.trips, i.anchors, modes)


def zone_catchment(spark: SparkSession, folder: str) -> DataFrame:
    """Home zones of the people who spend time in each zone."""
    i = Inputs(spark, folder)
    return population.zone_catchment(i.stays, i.anchors, i.zones)


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How many subscribers their main places single out."""
    from cellflow.operators import privacy
    i = Inputs(spark, folder)
    return privacy.reidentification_risk(i.stays, i.zones)


def cell_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that fall silent while their handover neighbours stay active."""
    i = Inputs(spark, folder)
    located = materialize(cleaning.locate(i.deduplicated_bucketed, i.cell_dim))
    return network.cell_outages(located, network.cell_handover_pairs(located, i.cell_dim))


def unknown_cell_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated positions of cells without a known one."""
    i = Inputs(spark, folder)
    return network.unknown_cell_positions(i.deduplicated_bucketed, i.cells)


def stays_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stays kept current over deliveries of two weeks each, in order of arrival."""
    from cellflow.plans.deliveries import apply_delivery, read_stays
    from cellflow.session import scratch_path
    i = Inputs(spark, folder)
    base = scratch_path(spark, "deliveries")
    fortnight = F.floor(F.unix_date(F.to_date("received_ts")) / 14)
    for (number,) in i.signals.select(fortnight.alias("n")).distinct().orderBy("n").collect():
        apply_delivery(spark, i.signals.where(fortnight == number), i.cell_dim, f"{base}/records", f"{base}/stays")
    return read_stays(spark, f"{base}/stays")


def radius_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays within 500 metres of where they began."""
    from cellflow.operators import radius
    return radius.radius_stays(Inputs(spark, folder).clean)


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The most people present at one moment per cell and day."""
    from cellflow.operators import presence
    return presence.peak_occupancy(Inputs(spark, folder).visits)


def shared_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """How many people any two zones have in common per week, from stored summaries."""
    from cellflow.plans import jobs
    from cellflow.session import scratch_path
    return jobs.shared_visitors_by_week(spark, Inputs(spark, folder).clean, scratch_path(spark, "visitors"))


def private_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """A zone-to-zone trip matrix with noise that protects every subscriber."""
    from cellflow.plans import jobs
    from cellflow.session import scratch_path
    i = Inputs(spark, folder)
    return jobs.private_od_matrix(spark, i.trips, i.zones, scratch_path(spark, "private-od"))


def live_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's visits to cells, published from the record stream as they end."""
    from cellflow.streaming import visits
    run = _StreamRun(spark, folder)
    return visits.live_visits(spark, run.signals_path, run.inputs.cell_dim, *run.sink("visits"))


def cell_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours at which a cell's share of the traffic changed for good."""
    from cellflow.operators import rhythm
    return rhythm.cell_level_shifts(rhythm.cell_hours(Inputs(spark, folder).located))


def cell_land_use(spark: SparkSession, folder: str) -> DataFrame:
    """Cells sorted into kinds of area, such as homes, offices and leisure, by their weekly rhythm."""
    from cellflow.operators import rhythm
    return rhythm.cell_land_use(rhythm.cell_hours(Inputs(spark, folder).located))


def zone_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest observed travel time between all zones, also those without trips of their own."""
    from cellflow.operators import flows
    return flows.zone_reachability(trip_duration_by_od(spark, folder))
