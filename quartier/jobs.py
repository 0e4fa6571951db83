"""Jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``crime_reports``,
``hex_zones``, ``display_labels`` and ``feed_lines`` (one Parquet dataset
each), builds its plan from the operators and returns the result as a
DataFrame. Jobs that write outputs (exports, ingests, streams) write under
the session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.dates import (iso_date, localized_date, month_cutoff, month_end,
                                      week_end)
from quartier.operators import changes, counts, filters, forecast, hotspots, labels as lbl, near_repeats as near
from quartier.operators import map_tiles, nearest, overlaps, quality, rates, records, series
from quartier.operators import shifts as shf
from quartier.operators import zones as zn
from quartier.operators.spatial import DEFAULT_TILE_SIZE, point_in_zone_join as _pip
from quartier.functions.geometry import MAX_LON, MIN_LAT, outer_bounds, usable_point, valid_rings
from quartier.plans import charts, report
from quartier.session import materialize, output_dir
from quartier.sources import feed
from quartier.sources.sinks import read_json_lines, write_json_lines
from quartier.sources.tables import Tables
from quartier.streaming import incidents as incidents_stream
from quartier.streaming import landing


def _daily(t: Tables, reused: bool = False) -> DataFrame:
    # One pass over the incidents. A plan that reads the reduction several
    # times (scalar bounds, grids, joins) reads a small checkpoint of it
    # instead of recomputing it from the large table each time.
    daily = counts.daily_counts(t.incidents())
    return materialize(daily) if reused else daily


def _zone_counts(t: Tables, reused: bool = False,
                 tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    # One spatial join, checkpointed when the plan reads it several times.
    cells = zn.zone_category_counts(zn.matched_rows(t.incidents(), t.zones(), tile_size))
    return materialize(cells) if reused else cells


# -- whole-table aggregates -------------------------------------------------

def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per category over the whole table."""
    return counts.category_counts(_daily(Tables(spark, tables_dir)))


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories in order of first appearance in the file."""
    return counts.distinct_categories(_daily(Tables(spark, tables_dir)))


def category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlisted categories in the data and listed categories absent from it."""
    t = Tables(spark, tables_dir)
    return counts.category_drift(_daily(t, reused=True), lbl.listed_categories(t.labels()))


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest and earliest dates, the last complete month end and the latest usable date."""
    return counts.latest_dates(Tables(spark, tables_dir).incidents())


def daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per day with data, per category."""
    return counts.daily_average(_daily(Tables(spark, tables_dir), reused=True))


def monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per calendar month spanned, per category."""
    avg = counts.period_average(_daily(Tables(spark, tables_dir), reused=True), "month")
    return avg.select("category", "incidents", F.col("periods").alias("months"),
                      F.col("average").alias("monthly_average"))


def weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per Monday-to-Sunday week spanned, per category."""
    avg = counts.period_average(_daily(Tables(spark, tables_dir), reused=True), "week")
    return avg.select("category", "incidents", F.col("periods").alias("weeks"),
                      F.col("average").alias("weekly_average"))


def daily_category_shift_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per day, category and shift: the base of all charts."""
    daily = _daily(Tables(spark, tables_dir))
    return (daily.filter(F.col("event_date").isNotNull() & F.col("category").isNotNull())
            .select("event_date", "category", "shift", "incidents"))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free monthly counts per category over complete months."""
    s = series.time_series(_daily(Tables(spark, tables_dir), reused=True), "month")
    return s.select("category", F.col("period_end").alias("month_end"), "incidents")


def weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free weekly counts per category of rows with a recorded shift."""
    s = series.time_series(_daily(Tables(spark, tables_dir), reused=True), "week")
    return s.select("category", F.col("period_end").alias("week_end"), "incidents")


def shift_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per category and listed shift, shifts as columns."""
    return shf.shift_crosstab(_daily(Tables(spark, tables_dir)))


def shift_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed shift's percentage of its category's incidents."""
    return shf.shift_share(_daily(Tables(spark, tables_dir)))


# -- calendar and label lookups ---------------------------------------------

def localized_date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident date in French and English display form."""
    dates = (Tables(spark, tables_dir).incidents().select("event_date")
             .filter(F.col("event_date").isNotNull()).distinct())
    langs = dates.select("event_date", F.explode(F.array(F.lit("fr"), F.lit("en"))).alias("lang"))
    return langs.select("event_date", "lang", localized_date("event_date", "lang").alias("label"))


def period_end_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident date with its month end, week end and complete-month cutoff."""
    dates = (Tables(spark, tables_dir).incidents().select("event_date")
             .filter(F.col("event_date").isNotNull()).distinct())
    return dates.select("event_date", iso_date("event_date").alias("iso_label"),
                        month_end("event_date").alias("month_end"),
                        week_end("event_date").alias("week_end"),
                        month_cutoff("event_date").alias("month_cutoff"))


def category_label_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category found in the incidents with its label in each language."""
    t = Tables(spark, tables_dir)
    return lbl.label_lookup(t.incidents(), t.labels())


def category_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-name slugs of category keys and display labels."""
    t = Tables(spark, tables_dir)
    texts = (t.incidents().select(F.col("category").alias("text"))
             .unionByName(t.labels().select(F.col("label").alias("text"))))
    return lbl.text_slugs(texts)


# -- row filters ----------------------------------------------------------------

def valid_coordinates(spark: SparkSession, tables_dir: str, min_lat: float = MIN_LAT,
                      max_lon: float = MAX_LON) -> DataFrame:
    """Incidents whose coordinates are usable for the map: north of one bound, west of the other."""
    return filters.valid_coordinates(Tables(spark, tables_dir).incidents(), min_lat, max_lon)


def complete_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents up to the last complete month end."""
    return filters.complete_months(Tables(spark, tables_dir).incidents())


def trailing_window(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Geolocated incidents of the last few months before the latest geolocated date."""
    return filters.trailing_window(Tables(spark, tables_dir).incidents(), months)


def prior_year_window(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Geolocated incidents of the same months one year before the trailing window."""
    return filters.prior_year_window(Tables(spark, tables_dir).incidents(), months)


def known_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of listed categories with their display positions."""
    t = Tables(spark, tables_dir)
    labels = t.labels()
    return filters.known_category_rows(t.incidents(), lbl.listed_keys(labels, "category"),
                                       lbl.listed_keys(labels, "shift"))


# -- spatial ----------------------------------------------------------------------

def point_in_zone_join(spark: SparkSession, tables_dir: str,
                       tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """Every geolocated incident paired with each zone strictly containing it."""
    t = Tables(spark, tables_dir)
    points = t.incidents().filter(usable_point())
    return _pip(points, t.zones(), tile_size).select("row_id", "zone_id", "event_date",
                                                     "category", "shift")


def zone_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocated incidents per zone and category, occupied cells only."""
    return _zone_counts(Tables(spark, tables_dir))


def empty_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones holding no incident with a category."""
    t = Tables(spark, tables_dir)
    return zn.empty_zones(t.zones(), _zone_counts(t))


def zone_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone with its polygon and all-time count per category (0 when none)."""
    t = Tables(spark, tables_dir)
    return zn.zone_heatmap(t.zones(), _zone_counts(t, reused=True))


def recent_zone_heatmap(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Zone heat map restricted to the trailing window of the last few months."""
    t = Tables(spark, tables_dir)
    recent = filters.trailing_window(t.incidents(), months)
    cells = materialize(zn.zone_category_counts(zn.matched_rows(recent, t.zones())))
    return zn.zone_heatmap(t.zones(), cells).select("zone_id", "category", "incidents")


def wide_zone_map(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """One row per zone: its polygon and a count column per listed category, named in ``lang``."""
    t = Tables(spark, tables_dir)
    wide = zn.dense_zone_matrix(t.zones(), _zone_counts(t), lbl.listed_category_keys(t.labels()))
    return lbl.translate_columns(wide, t.labels(), lang, lambda *counts: sum(counts[1:], counts[0]))


def zone_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean incident count per zone for each category, empty zones included."""
    t = Tables(spark, tables_dir)
    return zn.zone_means(t.zones(), _zone_counts(t))


def legend_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest zone-category count and smallest non-zero one."""
    return zn.legend_range(_zone_counts(Tables(spark, tables_dir)))


def top_zones_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k zones with most all-time incidents for each listed category."""
    t = Tables(spark, tables_dir)
    return zn.top_zones(_zone_counts(t), lbl.listed_categories(t.labels()), k)


def zone_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocated incidents per zone, category and calendar year."""
    t = Tables(spark, tables_dir)
    return zn.zone_year_counts(zn.matched_rows(t.incidents(), t.zones()))


def zone_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts per zone and listed category over complete months."""
    t = Tables(spark, tables_dir)
    incidents = t.incidents()
    cutoff = month_cutoff(filters.latest_date(incidents))
    return zn.zone_monthly_series(zn.matched_rows(incidents, t.zones()),
                                  lbl.listed_categories(t.labels()), cutoff)


def zone_shift_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and category, each listed shift's percentage of incidents."""
    t = Tables(spark, tables_dir)
    return zn.zone_shift_share(zn.matched_rows(t.incidents(), t.zones()))


def approx_distinct_locations_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact incidents and approximate distinct locations per zone."""
    t = Tables(spark, tables_dir)
    return zn.distinct_locations(zn.matched_rows(t.incidents(), t.zones()))


def approx_legend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantile class breaks of listed-category zone cells."""
    t = Tables(spark, tables_dir)
    return zn.legend_quantiles(_zone_counts(t), lbl.listed_categories(t.labels()))


def zone_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's ring and vertex counts, outer bounding box and validity.

    Fails when a zone id is null or repeated.
    """
    zones = Tables(spark, tables_dir).zones(check_keys=True)
    b = outer_bounds("rings")
    ok = valid_rings("rings")
    return zones.select(
        "zone_id",
        F.coalesce(F.size("rings"), F.lit(0)).cast("int").alias("ring_count"),
        F.coalesce(F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.coalesce(F.size(r), F.lit(0))),
                   F.lit(0)).cast("int").alias("vertex_count"),
        F.when(ok, b["min_x"]).alias("min_lon"), F.when(ok, b["min_y"]).alias("min_lat"),
        F.when(ok, b["max_x"]).alias("max_lon"), F.when(ok, b["max_y"]).alias("max_lat"),
        ok.alias("valid"))


def points_outside_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocated incidents that fall in no zone."""
    t = Tables(spark, tables_dir)
    return quality.points_outside_zones(t.incidents(), t.zones())


def multi_zone_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocated incidents lying in two or more overlapping zones."""
    t = Tables(spark, tables_dir)
    return quality.multi_zone_points(t.incidents(), t.zones())


def district_zone_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocated incidents reporting a district other than the usual one of their zone."""
    t = Tables(spark, tables_dir)
    return quality.district_zone_mismatch(t.incidents(), t.zones())


def coordinate_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many incidents each coordinate problem keeps off the map."""
    return quality.coordinate_rejects(Tables(spark, tables_dir).incidents())


def repeated_incident_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rows repeating an earlier row apart from their file position."""
    return quality.repeated_rows(Tables(spark, tables_dir).incidents())


def zone_hotspots(spark: SparkSession, tables_dir: str, min_score: float = hotspots.MIN_SCORE) -> DataFrame:
    """Score of each zone and category with its neighbours, and the hot-spot area it belongs to."""
    t = Tables(spark, tables_dir)
    return hotspots.zone_hotspots(t.zones(), _zone_counts(t, reused=True), min_score)


def zone_risk_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per 1,000 residents for each zone and category, plain and smoothed."""
    t = Tables(spark, tables_dir)
    return rates.zone_risk(t.zones(), _zone_counts(t, reused=True))


def completed_zone_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone map that also counts incidents without a place on it, so its totals equal the charts'."""
    t = Tables(spark, tables_dir)
    return rates.completed_zones(t.incidents(), t.zones())


def near_repeat_incidents(spark: SparkSession, tables_dir: str, max_metres: float = 200,
                          max_days: int = 14) -> DataFrame:
    """Per incident, the earlier ones of its category close by in the days before."""
    return near.near_repeats(Tables(spark, tables_dir).incidents(), max_metres, max_days)


def monthly_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected monthly incidents per listed category with a normal range, past and coming year."""
    t = Tables(spark, tables_dir)
    return forecast.monthly_forecast(_daily(t, reused=True), lbl.listed_categories(t.labels()))


# -- year-over-year changes -------------------------------------------------------

def change_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent and year-earlier window bounds for window lengths 1 to 12 months."""
    return changes.change_window_bounds(Tables(spark, tables_dir).incidents())


def _window_counts(spark, tables_dir, months):
    t = Tables(spark, tables_dir)
    return changes.window_counts(t.incidents(), t.zones(), months)


def period_pair_counts(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Per zone and category, counts in the trailing and the year-earlier window."""
    return changes.period_pair_counts(_window_counts(spark, tables_dir, months))


def yoy_changes(spark: SparkSession, tables_dir: str, months: int = changes.MONTHS,
                min_pct: float = changes.MIN_PCT, min_base: int = changes.MIN_BASE) -> DataFrame:
    """Zone and category pairs whose recent count changed sharply against a year before."""
    flagged = changes.significant_changes(_window_counts(spark, tables_dir, months),
                                          min_pct, min_base, base="prior")
    return flagged.select("zone_id", "category", "recent_count", "prior_count", "pct_change",
                          "recent_start", "recent_end", "prior_start", "prior_end")


def yoy_changes_recent_base(spark: SparkSession, tables_dir: str, months: int = changes.MONTHS,
                            min_pct: float = changes.MIN_PCT,
                            min_base: int = changes.MIN_BASE) -> DataFrame:
    """The change test with the recent count as base (year-earlier over recent)."""
    flagged = changes.significant_changes(_window_counts(spark, tables_dir, months),
                                          min_pct, min_base, base="recent")
    return flagged.select("zone_id", "category", "recent_count", "prior_count", "pct_change")


def yoy_change_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygons of zones with a flagged change and the percent change per flagged category."""
    t = Tables(spark, tables_dir)
    flagged = changes.significant_changes(materialize(changes.window_counts(t.incidents(), t.zones())))
    return changes.change_map(t.zones(), flagged)


def wide_change_map(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """One row per zone with a flagged change: percent change per listed category, named in ``lang``.

    Categories that were not flagged in the zone are null.
    """
    t = Tables(spark, tables_dir)
    flagged = changes.significant_changes(changes.window_counts(t.incidents(), t.zones()))
    listed = lbl.listed_category_keys(t.labels())
    wide = changes.change_pivot(flagged.filter(F.col("category").isin(listed)), listed)
    return lbl.translate_columns(wide, t.labels(), lang, changes.largest_change)


def zone_change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the change map as GeoJSON Features per language; return what was written.

    One Feature per language and zone with a flagged year-over-year change,
    holding the percent change per flagged category under the category's
    label, for the change layer of the map service.
    """
    t = Tables(spark, tables_dir)
    flagged = changes.significant_changes(materialize(changes.window_counts(t.incidents(), t.zones())))
    features = report.change_features(changes.change_map(t.zones(), flagged), t.labels())
    out = output_dir(spark, "zone_change_features", tables_dir)
    write_json_lines(features, out, "feature", ["lang"])
    return (read_json_lines(spark, out, "feature", ["lang"])
            .select("lang", F.get_json_object("feature", "$.id").cast("bigint").alias("zone_id"),
                    "feature"))


def citywide_yoy_changes(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Per category, city-wide counts of the recent months against a year before."""
    return changes.citywide_changes(Tables(spark, tables_dir).incidents(), months)


def nearest_zone_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest zone and distance of each usable point that lies in no zone."""
    t = Tables(spark, tables_dir)
    return nearest.nearest_zone_join(t.incidents(), t.zones())


def zone_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping zones, the ground they share and the incidents counted in both."""
    t = Tables(spark, tables_dir)
    return overlaps.zone_overlaps(t.incidents(), t.zones())


def record_months(spark: SparkSession, tables_dir: str, min_months: int = 12, min_count: int = 10) -> DataFrame:
    """Months with a category's highest count for a year or more, city-wide and per zone."""
    t = Tables(spark, tables_dir)
    return records.record_months(t.incidents(), t.zones(), min_months, min_count)


def map_tile_pyramid(spark: SparkSession, tables_dir: str, min_zoom: int = 8, max_zoom: int = 18) -> DataFrame:
    """Write incident counts per web-map tile, one folder per zoom; return what was written."""
    tiles = map_tiles.tile_counts(Tables(spark, tables_dir).incidents(), min_zoom, max_zoom)
    return map_tiles.write_tiles(tiles, output_dir(spark, "map_tile_pyramid", tables_dir))


# -- charts and reports -------------------------------------------------------------

def line_chart_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series per listed category with long-run averages, per language."""
    t = Tables(spark, tables_dir)
    return charts.line_chart(_daily(t, reused=True), t.labels(), "month")


def weekly_line_chart_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly series per listed category with long-run averages, per language."""
    t = Tables(spark, tables_dir)
    return charts.line_chart(_daily(t, reused=True), t.labels(), "week")


def pie_chart_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each listed category's incidents by time of day, per language."""
    t = Tables(spark, tables_dir)
    return charts.pie_chart(_daily(t), t.labels())


def summary_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories, mean per zone, legend range and latest date, per language."""
    t = Tables(spark, tables_dir)
    return charts.summary(_daily(t, reused=True), _zone_counts(t, reused=True), t.zones(), t.labels())


def zone_geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the zone heat map as GeoJSON Features per language; return what was written."""
    t = Tables(spark, tables_dir)
    features = report.zone_features(t.zones(), _zone_counts(t, reused=True), t.labels())
    out = output_dir(spark, "zone_geojson_export", tables_dir)
    write_json_lines(features, out, "feature", ["lang"])
    return (read_json_lines(spark, out, "feature", ["lang"])
            .select("lang", F.get_json_object("feature", "$.id").cast("bigint").alias("zone_id"),
                    "feature"))


def report_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write line chart, pie chart and summary payloads per language; return what was written."""
    t = Tables(spark, tables_dir)
    products = report.build_report(t.incidents(), t.zones(), t.labels())
    out = output_dir(spark, "report_json_export", tables_dir)
    write_json_lines(products["charts"], out, "payload", ["lang", "product"])
    return (read_json_lines(spark, out, "payload", ["lang", "product"])
            .select("lang", "product", "payload"))


def bilingual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Produce and write the map, charts and summary in every language.

    Returns the written products as ``lang, product, zone_id, payload``.
    """
    t = Tables(spark, tables_dir)
    products = report.build_report(t.incidents(), t.zones(), t.labels())
    out = output_dir(spark, "bilingual_report", tables_dir)
    report.write_report(products, out)
    return report.read_report(spark, out)


# -- landed CSV extracts ------------------------------------------------------------

def _parsed(spark, tables_dir):
    lines = Tables(spark, tables_dir).feed_lines()
    return lines, feed.parse_lines(lines)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines set aside by the ingest, with the reason for each."""
    return feed.quarantined(_parsed(spark, tables_dir)[1])


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, blank, parsed and quarantined lines, and date range."""
    lines, parsed = _parsed(spark, tables_dir)
    return feed.file_audit(lines, parsed)


def late_feed_rows(spark: SparkSession, tables_dir: str, max_lag_days: int = 120) -> DataFrame:
    """Parsed extract rows that landed long after the incident date."""
    return feed.late_rows(_parsed(spark, tables_dir)[1], max_lag_days)


def monthly_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each release of extracts raised the monthly counts already known."""
    return feed.monthly_revisions(_parsed(spark, tables_dir)[1])


def feed_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical data lines repeated within or across landed files."""
    return feed.repeated_lines(Tables(spark, tables_dir).feed_lines())


def incident_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict read of the landed extracts: fails on any malformed line."""
    return feed.strict_incidents(_parsed(spark, tables_dir)[1])


def incident_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed extracts into the incident table, setting malformed lines aside.

    Writes ``incidents/`` and ``quarantine/`` under the job's output
    folder, replacing earlier outputs, and returns the incident table.
    """
    _, parsed = _parsed(spark, tables_dir)
    out = output_dir(spark, "incident_csv_ingest", tables_dir)
    return feed.store_ingest(parsed, out)


# -- streaming ------------------------------------------------------------------------

def stream_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone and category counts kept up to date as incident rows stream in."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "stream_zone_counts", tables_dir)
    stream = incidents_stream.incident_stream(spark, t.path("crime_reports"))
    return incidents_stream.stream_zone_counts(stream, t.zones(), out)


def stream_zone_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone heat map of every zone and category, kept up to date as rows stream in."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "stream_zone_heatmap", tables_dir)
    stream = incidents_stream.incident_stream(spark, t.path("crime_reports"))
    return incidents_stream.stream_zone_heatmap(stream, t.zones(), out)


def stream_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts per category kept up to date, late rows included."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "stream_monthly_series", tables_dir)
    stream = incidents_stream.incident_stream(spark, t.path("crime_reports"))
    return incidents_stream.stream_monthly_counts(stream, out)


def stream_category_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlisted categories seen in streaming incident rows, alerted when first seen."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "stream_category_alert", tables_dir)
    stream = incidents_stream.incident_stream(spark, t.path("crime_reports"))
    return incidents_stream.stream_category_alerts(stream, lbl.listed_categories(t.labels()), out)


def stream_unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with far more incidents of a category than usual, alarmed as rows stream in."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "stream_unusual_days", tables_dir)
    return incidents_stream.stream_unusual_days(incidents_stream.incident_stream(spark, t.path("crime_reports")), out)


def landing_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous ingest of landed extract lines, resuming after stops."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "landing_stream_ingest", tables_dir)
    return landing.landing_ingest(landing.feed_line_stream(spark, t.path("feed_lines")), out)
