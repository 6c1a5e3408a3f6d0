"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``sensor_readings``, ``speed_limits``, ``sensors``,
``reading_lines``, ``export_requests``) and returns a lazy ``DataFrame``
with the job's documented columns.  They wire the operators together with
the standard parameters; call the operators directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopsense import session
from loopsense.functions.calendar import epoch_millis
from loopsense.operators import change_points, export, feature_power, jam_spread, labeling, limit_proposals, models, quality, sequences, sites, speed_summaries, stats, unusual_days, weather
from loopsense.operators import limits as limit_ops
from loopsense.plans import change_log, feed_export, forecast, requests, restartable, scaled_sets, training
from loopsense.sources import feed, tables

# Request used by the feature-subset export: any order and repeats resolve
# to sensor_id, hour, velocity.
SUBSET_REQUEST = ("velocity", "hour", "sensor_id", "hour")


def _readings(spark, data_dir):
    return tables.read_readings(spark, data_dir)


def _limits(spark, data_dir):
    return tables.read_limits(spark, data_dir)


# --- joins and labels -------------------------------------------------------

def attach_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its sensor's maximum velocity (left join, no time filter)."""
    return limit_ops.attach_limits(_readings(spark, data_dir), _limits(spark, data_dir)).select(
        *tables.READINGS_COLUMNS, "max_velocity"
    )


def jam_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined reading with its jam label (0 jam, 1 no jam, null if a value is missing)."""
    joined = limit_ops.attach_limits(_readings(spark, data_dir), _limits(spark, data_dir))
    return joined.select(
        "sensor_id",
        "ts",
        "velocity",
        "max_velocity",
        labeling.jam_label(F.col("velocity"), F.col("max_velocity"), 0.5).alias("label"),
    )


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of March 2012 (inclusive bounds), all columns."""
    return labeling.filter_time_range(
        _readings(spark, data_dir), "2012-03-01 00:00:00", "2012-03-31 23:59:59"
    )


def distinct_sensor_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (sensor, limit) pairs of the join, exposing missing and conflicting limits."""
    return limit_ops.distinct_sensor_limits(_readings(spark, data_dir), _limits(spark, data_dir))


def preview_joined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 200 joined reading/limit rows."""
    return limit_ops.preview_joined(_readings(spark, data_dir), _limits(spark, data_dir), 200)


# --- the training-set export ------------------------------------------------

def jam_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sixteen features as sparse training lines, ratio 0.5, default range."""
    return training.training_lines(_readings(spark, data_dir), _limits(spark, data_dir))


def jam_training_set_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`jam_training_set`, but failing on in-range readings without limit or velocity."""
    return training.strict_training_lines(_readings(spark, data_dir), _limits(spark, data_dir))


def jam_training_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with sensor_id, hour and velocity only, renumbered 1..3."""
    return training.training_lines(
        _readings(spark, data_dir), _limits(spark, data_dir), features=SUBSET_REQUEST
    )


def jam_training_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subset lines in the 18-slot spacing of older exports."""
    return training.training_lines(
        _readings(spark, data_dir), _limits(spark, data_dir), features=SUBSET_REQUEST, padded=True
    )


def reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled examples as typed feature columns."""
    return training.reading_features(_readings(spark, data_dir), _limits(spark, data_dir))


def training_set_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines with their reading's year and month (the partition keys of the export)."""
    return training.training_lines_by_month(_readings(spark, data_dir), _limits(spark, data_dir))


# --- the raw feed -------------------------------------------------------------

def scan_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed split into nine named text fields."""
    return feed.scan_reading_lines(tables.read_reading_lines(spark, data_dir))


def screen_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with the first reason it would break the export (null when good)."""
    return feed.screen_malformed_lines(tables.read_reading_lines(spark, data_dir))


# --- examples shared by the statistics -------------------------------------------

def _examples(spark, data_dir):
    """Labelled examples at ratio 0.5 over the default range."""
    return training.training_examples(_readings(spark, data_dir), _limits(spark, data_dir))


def _sensors(spark, data_dir):
    return tables.read_sensors(spark, data_dir)


# --- resends, versions, lateness ---------------------------------------------------

def exact_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once with identical content, with their copy count."""
    return quality.exact_duplicate_readings(_readings(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with exact resends removed."""
    return quality.dedup_readings(_readings(spark, data_dir))


def latest_reading_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently received version of every (sensor, time) reading."""
    return quality.latest_reading_version(_readings(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and month, readings received more than an hour after measurement."""
    return quality.late_arrivals(_readings(spark, data_dir))


def sensor_location_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors reporting positions other than their usual or registry one."""
    return quality.sensor_location_drift(_readings(spark, data_dir), _sensors(spark, data_dir))


def velocity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with NaN, negative or over twice the limit velocities."""
    return quality.velocity_outliers(_readings(spark, data_dir), _limits(spark, data_dir))


def readings_per_sensor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly coverage matrix per sensor."""
    return quality.readings_per_sensor_month(_readings(spark, data_dir))


def sensor_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids across readings, registry and limits, with presence in each."""
    return quality.sensor_registry_coverage(
        _readings(spark, data_dir), _sensors(spark, data_dir), _limits(spark, data_dir)
    )


def first_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor first and last reading time and days with readings."""
    return quality.first_last_reading(_readings(spark, data_dir))


def feature_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN, zero, range, mean and distinct profile of each numeric reading column."""
    return quality.feature_value_profile(_readings(spark, data_dir))


def readings_without_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose in-range readings have no usable maximum velocity."""
    in_range = labeling.filter_time_range(_readings(spark, data_dir))
    return limit_ops.readings_without_limit(in_range, _limits(spark, data_dir))


def conflicting_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with more than one different maximum velocity."""
    return limit_ops.conflicting_limits(_limits(spark, data_dir), _readings(spark, data_dir))


def unused_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit rows of sensors that never report."""
    return limit_ops.unused_limits(_limits(spark, data_dir), _readings(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed lines per file and reason."""
    screened = feed.screen_malformed_lines(tables.read_reading_lines(spark, data_dir))
    return quality.quarantine_summary(screened)


def sensor_screen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality row per reporting sensor."""
    return quality.sensor_screen_summary(
        _readings(spark, data_dir), _sensors(spark, data_dir), _limits(spark, data_dir)
    )


def sensor_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry sensors and readings per normalised detector type."""
    return quality.sensor_type_census(_sensors(spark, data_dir), _readings(spark, data_dir))


def screen_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading flagged inside or outside the 2009-2014 coverage window."""
    return labeling.screen_time_coverage(_readings(spark, data_dir))


def screen_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting sensor id with its count and registered-range check."""
    return quality.screen_sensor_id(_readings(spark, data_dir))


def screen_sensor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry sensor with its detector-type check."""
    return quality.screen_sensor_type(_sensors(spark, data_dir))


# --- jam statistics ---------------------------------------------------------------

def jam_share_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples, jams and jam share per sensor (ratio 0.5, default range)."""
    return stats.jam_share_by_sensor(_examples(spark, data_dir))


def jam_share_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam share for each hour of each ISO weekday: the weekly congestion profile."""
    return stats.jam_share_by_hour_weekday(_examples(spark, data_dir))


def jam_share_by_period_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam share per year, month and part of day: seasonal and daily patterns."""
    return stats.jam_share_by_period_month(_examples(spark, data_dir))


def label_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the training set per year: jam and no-jam counts."""
    return stats.label_counts_by_year(_examples(spark, data_dir))


def jam_share_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam share for ratios 0.1 ... 1.0, computed in one pass, to choose the threshold."""
    return stats.jam_share_by_ratio(_examples(spark, data_dir))


def jam_share_by_rain_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam share per whole millimetre of rain (10 mm and more together)."""
    return stats.jam_share_by_rain_bucket(_examples(spark, data_dir))


def jam_share_by_temperature_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam share per five-degree temperature bucket."""
    return stats.jam_share_by_temperature_bucket(_examples(spark, data_dir))


def jam_share_by_sensor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam share per normalised detector type from the registry."""
    return stats.jam_share_by_sensor_type(_examples(spark, data_dir), _sensors(spark, data_dir))


def speed_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per tenth of velocity / maximum velocity, to guide the ratio choice."""
    return stats.speed_ratio_histogram(_examples(spark, data_dir))


def top_jam_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 sensors with the highest jam share among those with at least 30 examples."""
    return stats.top_jam_sensors(_examples(spark, data_dir))


def limit_exceedance_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of in-range readings faster than their sensor's maximum velocity."""
    return stats.limit_exceedance_by_sensor(_examples(spark, data_dir))


def sensor_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings, velocity range and mean, vehicles."""
    return stats.sensor_daily_profile(_readings(spark, data_dir))


def sensor_hourly_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed of moving traffic per sensor and hour of day."""
    return stats.sensor_hourly_velocity(_readings(spark, data_dir))


def hourly_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide vehicles, reporting sensors and readings per clock hour."""
    return stats.hourly_traffic_volume(_readings(spark, data_dir))


def busiest_sensors_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors with the most vehicles in the default range."""
    return stats.busiest_sensors_by_volume(_readings(spark, data_dir))


def median_velocity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median velocity per sensor and part of day."""
    return stats.median_velocity_by_period(_readings(spark, data_dir))


def approx_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of velocity per sensor (rank error under 0.1%)."""
    return stats.approx_velocity_quantiles(_readings(spark, data_dir))


def approx_distinct_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors per day (HyperLogLog++), exact row counts."""
    return stats.approx_distinct_sensors_per_day(_readings(spark, data_dir))


def free_flow_speed_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """85th-percentile moving velocity per sensor, with whether a usable limit exists."""
    return stats.free_flow_speed_estimate(_readings(spark, data_dir), _limits(spark, data_dir))


def heavy_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors sending at least 1% of all readings, with exact counts and shares."""
    return stats.heavy_reporting_sensors(_readings(spark, data_dir))


# --- sequences -----------------------------------------------------------------------

def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages: consecutive reading times of a sensor more than 24 hours apart."""
    return sequences.reading_gaps(_readings(spark, data_dir))


def jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of jammed reading times (steps of at most 5 minutes) per sensor."""
    return sequences.jam_episodes(_examples(spark, data_dir))


def longest_jam_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's longest jam episode."""
    return sequences.longest_jam_per_sensor(sequences.jam_episodes(_examples(spark, data_dir)))


def jam_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, moves between jam and clear from one reading time to the next."""
    return sequences.jam_transition_counts(_examples(spark, data_dir))


def rolling_jam_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling jam share per sensor and day with examples."""
    return sequences.rolling_jam_share(_examples(spark, data_dir))


# --- calendar and epoch ----------------------------------------------------------------

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every reading's wall-clock time."""
    values = export.feature_values(F.col("ts"))
    return _readings(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "sensor_id", "ts", *[values[n].alias(n) for n in ("year", "month", "day", "hour", "minute", "weekday", "period")]
    )


def epoch_millis_by_zone(spark: SparkSession, data_dir: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Epoch milliseconds of every reading time, read as UTC and as local time in ``tz``."""
    return _readings(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "sensor_id",
        "ts",
        epoch_millis(F.col("ts"), "UTC").alias("epoch_ms_utc"),
        epoch_millis(F.col("ts"), tz).alias("epoch_ms_zone"),
    )


def parse_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subset export read back into label, indices and values."""
    return export.parse_training_lines(jam_training_subset(spark, data_dir))


# --- the raw feed, end to end ---------------------------------------------------------------

def ingest_feed_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from every good feed line."""
    return feed_export.ingest_feed_to_readings(tables.read_reading_lines(spark, data_dir))


def jam_training_set_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines straight from the raw feed, bad lines set aside."""
    return feed_export.feed_training_lines(tables.read_reading_lines(spark, data_dir), _limits(spark, data_dir))


# --- export requests --------------------------------------------------------------------

def validate_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first failing rule of every logged export request."""
    return requests.validate_export_requests(tables.read_export_requests(spark, data_dir))


def export_request_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines of every valid logged request, tagged with its id."""
    return requests.export_request_lines(
        tables.read_export_requests(spark, data_dir), _readings(spark, data_dir), _limits(spark, data_dir)
    )


# --- graph and models ---------------------------------------------------------------------

def sensor_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry sensors grouped into sites of transitively close neighbours."""
    return sites.sensor_site_groups(_sensors(spark, data_dir))


def jam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam classifier trained on 2009-2013 and scored on 2014; the model and its
    2014 AUC and accuracy are saved to the shared folder."""
    examples = export.feature_frame(_examples(spark, data_dir), keep=("ts",))
    scored, _ = models.train_and_report(examples, session.new_work_dir(spark, "jam-classifier-model"))
    return scored


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors clustered by their hourly jam-share profile."""
    examples = training.reading_features(_readings(spark, data_dir), _limits(spark, data_dir))
    return models.sensor_profile_clusters(examples)


# --- restartable and incremental exports ----------------------------------------------------

def training_export_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full export written slice by slice (groups of input files) into the shared folder,
    read back once complete."""
    out = session.new_work_dir(spark, "restartable-export")
    restartable.restartable_export_by_files(
        spark, tables.table_path(data_dir, "sensor_readings"), _limits(spark, data_dir), out
    )
    return restartable.read_completed_export(spark, out)


def training_increment_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of readings received in 2012 (after 2012-01-01 00:00:00, up to 2013-01-01 00:00:00)."""
    return restartable.arrival_window_lines(
        _readings(spark, data_dir), _limits(spark, data_dir), "2012-01-01 00:00:00", "2013-01-01 00:00:00"
    )


# --- further reports --------------------------------------------------------------------

def export_left_out_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range readings the export leaves out, per reason, with the sensors affected."""
    return training.left_out_summary(_readings(spark, data_dir), _limits(spark, data_dir))


def jam_share_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jam share per site of neighbouring registry sensors."""
    return stats.jam_share_by_site(_examples(spark, data_dir), sites.sensor_site_groups(_sensors(spark, data_dir)))


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, skipped lines, good lines and quarantined lines."""
    return feed.feed_file_quality(tables.read_reading_lines(spark, data_dir))


# --- following corrections, forecasts, choosing features and limits -------------------------

def training_set_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, the training lines to add and to take back; each day is written as an output of its own."""
    folder = session.new_work_dir(spark, "change-log")
    change_log.append_changes(spark, _readings(spark, data_dir), _limits(spark, data_dir), folder)
    return change_log.read_changes(spark, folder)


def jam_forecast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines labelled with whether the sensor jams within the next hour, written as text and read back."""
    folder = session.new_work_dir(spark, "forecast-set")
    return spark.read.text(forecast.export_forecast_set(spark, _readings(spark, data_dir), _limits(spark, data_dir), folder))


def feature_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone, learned on 2009-2013, predicts the jams of 2014."""
    return feature_power.feature_predictive_power(reading_features(spark, data_dir))


def sensor_limit_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A maximum velocity for every sensor without a usable one."""
    sensors = _sensors(spark, data_dir)
    return limit_proposals.sensor_limit_proposals(_readings(spark, data_dir), _limits(spark, data_dir), sensors, sites.sensor_site_groups(sensors))


def readings_with_filled_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading, with missing rain and temperature filled from nearby sensors' latest reports."""
    return weather.fill_weather(_readings(spark, data_dir), _sensors(spark, data_dir))


def unusual_traffic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how far its jams exceed or fall short of the usual ones."""
    return unusual_days.unusual_traffic_days(_examples(spark, data_dir))


def scaled_training_and_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training lines of 2009-2013 and test lines of 2014, written as text and read back."""
    folder = session.new_work_dir(spark, "scaled-sets")
    paths = scaled_sets.export_scaled_sets(spark, _readings(spark, data_dir), _limits(spark, data_dir), folder)
    train, test = (spark.read.text(paths[name]).select(F.lit(name).alias("set_name"), "value") for name in scaled_sets.SETS)
    return train.unionByName(test)


def speed_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the stretches of days between lasting shifts of its speed level."""
    return change_points.speed_change_points(_readings(spark, data_dir))


def jam_spread_between_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a site is jammed up to an hour after a neighbouring one was."""
    sensors = _sensors(spark, data_dir)
    return jam_spread.jam_spread_between_sites(_examples(spark, data_dir), sensors, sites.sensor_site_groups(sensors))


def stored_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 85th percentile speed of each sensor over the year up to each month, read from stored daily summaries alone."""
    table = session.new_work_dir(spark, "speed-summaries")
    speed_summaries.store_summaries(spark, _readings(spark, data_dir), table)
    return speed_summaries.yearly_percentiles(speed_summaries.read_summaries(spark, table), {"p50": 0.5, "p85": 0.85})
