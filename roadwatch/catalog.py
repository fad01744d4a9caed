"""Every report, run against a folder of tables.

Each function takes a session and a tables folder (``position_reports``,
``report_lines`` and ``speed_zones`` as ``<name>.parquet``) and returns the
report as a DataFrame. Jobs that write output (CSV delivery, ingest, streams)
write below a fresh folder in the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import filters, trips
from roadwatch.plans import accidents as acc
from roadwatch.plans import average_speed as avg
from roadwatch.plans import (
    archive,
    companions,
    congestion,
    drivers,
    feed,
    fine_ledger,
    forecast,
    job,
    notices,
    positions,
    quality,
    shared_id,
    speeding,
    summaries,
    traffic,
)
from roadwatch.plans.job import deliver_report_files, run_telematics_job
from roadwatch.session import work_dir
from roadwatch.sources.feed import read_feed_lines, write_feed_files
from roadwatch.sources.reports_csv import read_report_csv, write_report
from roadwatch.sources.tables import lines_in, reports_in, table_path, zones_in
from roadwatch.streaming import jobs
from roadwatch.streaming import reports as streams
from roadwatch.streaming import warnings
from roadwatch.streaming.sources import report_stream, stage_by_batch


def _stream_path(tables_dir: str, name: str) -> str:
    # A file stream source needs a folder or a glob; the glob also matches a
    # table stored as a single Parquet file.
    return table_path(tables_dir, name) + "*"


# Application reports -------------------------------------------------------

def speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines, delivered as the headerless CSV output ``speedfines``."""
    out = f"{work_dir(spark, 'reports')}/speedfines"
    write_report(speeding.speed_fines(reports_in(spark, tables_dir)), out)
    return read_report_csv(spark, out, "speedfines")


def avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines, delivered as the headerless CSV output ``avgspeedfines``."""
    out = f"{work_dir(spark, 'reports')}/avgspeedfines"
    write_report(avg.avg_speed_fines(reports_in(spark, tables_dir)), out)
    return read_report_csv(spark, out, "avgspeedfines")


def accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts, delivered as the headerless CSV output ``accidents``."""
    out = f"{work_dir(spark, 'reports')}/accidents"
    write_report(acc.accidents(reports_in(spark, tables_dir)), out)
    return read_report_csv(spark, out, "accidents")


def telematics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job over the raw feed table: three CSV reports and the rejected lines; returns row counts."""
    return run_telematics_job(spark, table_path(tables_dir, "report_lines"), work_dir(spark, "telematics"))


def telematics_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job as its command line runs it: text files in, three plain CSV files out; returns their rows."""
    work = work_dir(spark, "telematics-files")
    write_feed_files(lines_in(spark, tables_dir), f"{work}/feed")
    if job.main(["job", f"{work}/feed", f"{work}/reports", "--text", "--files"]):
        raise RuntimeError("the job did not accept its arguments")
    return job.read_report_files(spark, f"{work}/reports")


def write_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three reports as single CSV files; returns every written line with its file name."""
    return deliver_report_files(reports_in(spark, tables_dir), work_dir(spark, "reports-csv"))


# Operators -----------------------------------------------------------------

def speeding_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports strictly above 90 mph, all columns."""
    return filters.speeding_reports(reports_in(spark, tables_dir))


def fine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report in the fine layout (time, vid, xway, seg, dir, spd)."""
    return filters.fine_records(reports_in(spark, tables_dir))


def zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports in segments 52 to 56."""
    return filters.zone_reports(reports_in(spark, tables_dir))


def stopped_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with zero speed."""
    return filters.stopped_reports(reports_in(spark, tables_dir))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with its event-time timestamp ``ts``."""
    return filters.with_event_time(reports_in(spark, tables_dir))


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of every vehicle on every highway and direction, cut at gaps above 31 s."""
    return trips.trip_sessions(reports_in(spark, tables_dir))


def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips through segments 52 to 56 with their lowest and highest report."""
    return trips.trip_endpoints(reports_in(spark, tables_dir))


def trip_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed of every trip through segments 52 to 56."""
    return trips.trip_speeds(reports_in(spark, tables_dir))


def zone_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips crossing segments 52 to 56 above 60 mph, times ordered by direction."""
    return trips.zone_violations(trips.with_trip_speed(trips.trip_endpoints(reports_in(spark, tables_dir))))


def count_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of four reports (any speed) of each vehicle at each exact place."""
    return acc.count_windows_report(reports_in(spark, tables_dir))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: span, reports, position range, top speed and stopped reports."""
    return trips.trip_summary(reports_in(spark, tables_dir))


# Accident and zone reports -------------------------------------------------

def accidents_consecutive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts by the documented rule of four consecutive stopped reports."""
    return acc.accidents_consecutive(reports_in(spark, tables_dir))


def accident_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incident per vehicle and place with at least four stopped reports."""
    return acc.accident_incidents(reports_in(spark, tables_dir))


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments ranked by accident incidents."""
    return acc.accident_hotspots(reports_in(spark, tables_dir))


def zone_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines of every configured zone."""
    return avg.zone_avg_speed_fines(reports_in(spark, tables_dir), zones_in(spark, tables_dir))


def zone_fine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: cleaned label, crossings and fines."""
    return avg.zone_fine_summary(reports_in(spark, tables_dir), zones_in(spark, tables_dir))


def zone_crossing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per highway and direction: trips, crossings, fines and crossing speeds."""
    return avg.zone_crossing_stats(reports_in(spark, tables_dir))


def zone_speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per highway and direction: approximate median and 95th percentile crossing speed."""
    return avg.zone_speed_quantiles_approx(reports_in(spark, tables_dir))


# Summaries and quality -----------------------------------------------------

def vehicle_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: speed fines, average-speed fines and accident alerts."""
    return summaries.vehicle_violation_summary(reports_in(spark, tables_dir))


def highway_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per highway and direction: reports, the three reports' counts and fined share of crossings."""
    return summaries.highway_violation_summary(reports_in(spark, tables_dir))


def speeders_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per highway and hour: fines, speeding vehicles and top fined speed."""
    return speeding.speeders_per_hour(reports_in(spark, tables_dir))


def top_speeders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with the most speed fines, rank 100 and ties included."""
    return speeding.top_speeders(reports_in(spark, tables_dir))


def distinct_speeders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per highway and direction: fines and an estimate of distinct speeding vehicles."""
    return speeding.distinct_speeders_approx(reports_in(spark, tables_dir))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports received more than once, with their copies."""
    return quality.duplicate_reports(reports_in(spark, tables_dir))


def report_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports breaking documented ranges, with the failed checks."""
    return quality.report_range_violations(reports_in(spark, tables_dir))


def segment_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and minute: reports, distinct vehicles and mean speed."""
    return quality.segment_minute_stats(reports_in(spark, tables_dir))


def segment_speed_p85_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: moving reports and approximate 85th-percentile speed."""
    return quality.segment_speed_p85_approx(reports_in(spark, tables_dir))


def vehicle_speed_vs_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: its speed beside that of the traffic around it."""
    return traffic.vehicle_speed_vs_traffic(reports_in(spark, tables_dir))


def vehicle_tolls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: visits to congested segments and their tolls."""
    return traffic.vehicle_tolls(reports_in(spark, tables_dir))


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected travel time between any two segments, for each quarter-hour of departure."""
    return traffic.route_travel_times(reports_in(spark, tables_dir))


def unregistered_vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single trips of the vehicles that share id 0."""
    return shared_id.unregistered_vehicle_trips(reports_in(spark, tables_dir))


# Raw feed ------------------------------------------------------------------

def read_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the feed out as delivered (one text file per batch) and read it back."""
    folder = work_dir(spark, "feed-files")
    write_feed_files(lines_in(spark, tables_dir), folder)
    return read_feed_lines(spark, folder)


def validate_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A validity verdict for every raw line."""
    return feed.validate_report_lines(lines_in(spark, tables_dir))


def ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw lines into a typed reports table and a quarantine; returns the reports."""
    out = work_dir(spark, "ingest")
    feed.ingest_report_lines(lines_in(spark, tables_dir), f"{out}/reports", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reports")


def quarantine_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw lines with the reason of their first defect."""
    return feed.quarantine_report_lines(lines_in(spark, tables_dir))


def parse_reports_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports of the raw lines; fails when any line is invalid."""
    return feed.parse_reports_strict(lines_in(spark, tables_dir))


def feed_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch: lines, valid and invalid lines, time span and vehicles."""
    return feed.feed_batch_stats(lines_in(spark, tables_dir))


def repeated_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports carried by more than one raw line."""
    return feed.repeated_report_lines(lines_in(spark, tables_dir))


def out_of_order_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reports arriving after a later report of the same vehicle."""
    return feed.out_of_order_reports(lines_in(spark, tables_dir))


def late_zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone reports arriving behind the average-speed job's watermark."""
    return feed.late_zone_reports(lines_in(spark, tables_dir))


def report_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw feed into a new archive: each report once, in its latest version."""
    folder = work_dir(spark, "archive")
    archive.load_lines(lines_in(spark, tables_dir), folder)
    return archive.read_archive(spark, folder)


def fine_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice for each trip of the raw feed that has fines, resent reports counted once."""
    folder = work_dir(spark, "notices")
    notices.write_fine_notices(lines_in(spark, tables_dir), folder)
    return notices.read_fine_notices(spark, folder)


def avg_speed_fine_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines issued and withdrawn as the feed arrives, taken in by two runs.

    The second run is given all batches, also those that the first has taken in.
    """
    ledger = work_dir(spark, "fine-ledger")
    lines = lines_in(spark, tables_dir)
    half = lines.agg(F.avg("batch_no")).first()[0] or 0
    fine_ledger.take_in(lines.where(F.col("batch_no") <= half), ledger)
    fine_ledger.take_in(lines, ledger, end_of_feed=True)
    return fine_ledger.fine_changes(spark, ledger)


# Traffic -------------------------------------------------------------------

def multi_vehicle_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times at which several vehicles stood in one segment."""
    return acc.multi_vehicle_accidents(reports_in(spark, tables_dir))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic jams with their extent, duration and vehicles."""
    return congestion.congestion_episodes(reports_in(spark, tables_dir))


def unusual_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each vehicle's speeds depart from what is usual where it drove."""
    return drivers.unusual_drivers(reports_in(spark, tables_dir))


def repaired_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plausible position for each moment of each trip."""
    return positions.repaired_positions(reports_in(spark, tables_dir))


def fine_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of an average-speed fine, told before each crossing of the zone."""
    return forecast.fine_forecast(reports_in(spark, tables_dir))


def vehicles_travelling_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vehicles that are near each other in at least five minutes."""
    return companions.vehicles_travelling_together(reports_in(spark, tables_dir))


# Streams -------------------------------------------------------------------

def _report_stream_run(spark: SparkSession, tables_dir: str, name: str, transform, close: bool) -> str:
    work = work_dir(spark, name)
    jobs.run_to_end(
        spark,
        lambda: report_stream(spark, _stream_path(tables_dir, "position_reports")),
        transform,
        f"{work}/out",
        f"{work}/checkpoint",
        f"{work}/control" if close else None,
        end_input=close,
    )
    return work


def speed_fines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines on a stream of the reports, appended as CSV."""
    work = _report_stream_run(spark, tables_dir, "speedfines-stream", streams.speed_fines_stream, False)
    return read_report_csv(spark, f"{work}/out", "speedfines")


def avg_speed_fines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines on a stream of the reports, closed at end of input."""
    work = _report_stream_run(spark, tables_dir, "avgspeedfines-stream", streams.avg_speed_fines_stream, True)
    return read_report_csv(spark, f"{work}/out", "avgspeedfines")


def trip_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips on a stream of the reports, each appended once closed."""
    work = _report_stream_run(spark, tables_dir, "trips-stream", streams.trip_sessions_stream, True)
    return spark.read.schema(
        "vid INT, xway INT, dir INT, start_time INT, end_time INT, reports BIGINT"
    ).csv(f"{work}/out").where(F.col("vid").isNotNull())


def accidents_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts on a stream of the reports, with per-place state."""
    work = _report_stream_run(spark, tables_dir, "accidents-stream", streams.accidents_stream, False)
    return read_report_csv(spark, f"{work}/out", "accidents")


def accidents_stream_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts on a stream with a 300 s event-time state timeout."""
    work = _report_stream_run(
        spark, tables_dir, "accidents-timeout-stream", streams.accidents_stream_timeout, False
    )
    return read_report_csv(spark, f"{work}/out", "accidents")


def accident_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings of stopped vehicles ahead, on a stream of the reports."""
    work = _report_stream_run(spark, tables_dir, "accident-warnings", warnings.accident_warnings_stream, False)
    return spark.read.schema(warnings.ACCIDENT_WARNINGS_DDL).csv(f"{work}/out")


def silent_vehicles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that stopped reporting without having left, on a stream of the reports."""
    work = _report_stream_run(spark, tables_dir, "silent-vehicles", warnings.silent_vehicles_stream, False)
    return spark.read.schema(warnings.SILENT_VEHICLES_DDL).csv(f"{work}/out")


def zone_avg_speed_fines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone average-speed fines on a stream of the reports, closed at end of input."""
    zones = zones_in(spark, tables_dir)
    work = _report_stream_run(
        spark, tables_dir, "zone-fines-stream", lambda s: streams.zone_avg_speed_fines_stream(s, zones), True
    )
    return spark.read.schema(
        "zone_id BIGINT, time1 INT, time2 INT, vid INT, xway INT, dir INT, avg_spd DOUBLE"
    ).csv(f"{work}/out")


def segment_minute_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute segment traffic on a stream of the reports, closed at end of input."""
    work = _report_stream_run(spark, tables_dir, "segment-minutes-stream", streams.segment_minute_stats_stream, True)
    return spark.read.schema(
        "xway INT, dir INT, seg INT, minute INT, reports BIGINT, vehicles BIGINT, avg_spd DOUBLE"
    ).csv(f"{work}/out")


def accidents_consecutive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented stop rule on a stream of the reports."""
    work = _report_stream_run(spark, tables_dir, "consecutive-stream", streams.accidents_consecutive_stream, False)
    return read_report_csv(spark, f"{work}/out", "accidents")


def ingest_reports_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous ingest of the raw lines; returns the typed reports written."""
    work = work_dir(spark, "ingest-stream")
    lines = jobs.lines_stream(spark, _stream_path(tables_dir, "report_lines"))
    jobs.ingest_lines_stream(spark, lines, f"{work}/reports", f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return jobs.read_ingested(spark, f"{work}/reports")


def telematics_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application as four streaming queries; returns row counts."""
    return jobs.run_telematics_stream_job(
        spark, _stream_path(tables_dir, "report_lines"), work_dir(spark, "telematics-stream"), end_input=True
    )


def _staged_feed(spark: SparkSession, tables_dir: str, work: str) -> str:
    staged = f"{work}/staged"
    stage_by_batch(lines_in(spark, tables_dir), staged)
    return staged


def accidents_feed_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents over the raw feed replayed one arrival batch per micro-batch."""
    work = work_dir(spark, "accidents-replay")
    staged = _staged_feed(spark, tables_dir, work)
    jobs.run_to_end(
        spark,
        lambda: jobs.replay_reports(spark, staged),
        streams.accidents_stream,
        f"{work}/out",
        f"{work}/checkpoint",
        partitions=jobs.replay_partitions(lines_in(spark, tables_dir)),
    )
    return read_report_csv(spark, f"{work}/out", "accidents")


def avg_speed_fines_feed_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines over the raw feed replayed one arrival batch per
    micro-batch, with a one-second watermark: a late report still joins its
    trip while the trip is open, and is dropped once the trip has closed."""
    work = work_dir(spark, "avgspeedfines-replay")
    staged = _staged_feed(spark, tables_dir, work)
    jobs.run_to_end(
        spark,
        lambda: jobs.replay_reports(spark, staged),
        streams.avg_speed_fines_replay_stream,
        f"{work}/out",
        f"{work}/checkpoint",
        f"{work}/control",
        end_input=True,
        partitions=jobs.replay_partitions(lines_in(spark, tables_dir)),
    )
    return read_report_csv(spark, f"{work}/out", "avgspeedfines")
