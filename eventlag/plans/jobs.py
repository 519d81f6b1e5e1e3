"""One function per analysis, taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``: ``recall_raw``, ``outbreak_raw``,
``recall_pages``, ``outbreak_export`` and ``pathogen_keywords``. Each function returns a
DataFrame that the caller writes or collects; some run a first part at once. The marts, the
dictionary and the quarantines also replace their table in the session's catalog. Jobs with a
``root`` keep their state in that folder from run to run; without one they start afresh.

``earliest_match`` publishes its rows as ``silver.int_outbreak_recall_matched``. The marts compute
the match themselves unless they are given the name of a published one, as ``lag_marts`` does.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.operators import (
    archive,
    clusters,
    estimates,
    firms,
    incremental,
    likelihood,
    loads,
    matching,
    models,
    outbreaks,
    quality,
    recalls,
    staging,
    suggestions,
    summaries,
    versions,
    waits,
)
from eventlag.operators.keywords import Dictionary, load_dictionary
from eventlag.plans.workspace import publish, run_folder
from eventlag.sources import pages, versioned
from eventlag.sources.tables import (
    OUTBREAK_RAW,
    PATHOGEN_KEYWORDS,
    RECALL_FETCHES,
    RECALL_PAGES,
    RECALL_RAW,
    read_table,
)

log = logging.getLogger(__name__)


def _recalls(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_recalls(read_table(spark, folder, RECALL_RAW))


def _outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_outbreaks(read_table(spark, folder, OUTBREAK_RAW))


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return load_dictionary(read_table(spark, folder, PATHOGEN_KEYWORDS))


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    return matching.earliest_match(_outbreaks(spark, folder), _recalls(spark, folder), _dictionary(spark, folder))


def stg_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed food recalls."""
    return _recalls(spark, folder)


def stg_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, numbered food outbreaks."""
    return _outbreaks(spark, folder)


def keyword_seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword dictionary, published as the table ``raw.pathogen_mapping``."""
    return publish(_dictionary(spark, folder), "raw", "pathogen_mapping")


def earliest_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each food outbreak's earliest keyword-sharing recall within 180 days, published for the marts."""
    return publish(_matched(spark, folder), "silver", "int_outbreak_recall_matched", view=True)


def match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every outbreak-recall candidate pair within 180 days."""
    return matching.match_candidates(
        _outbreaks(spark, folder), _recalls(spark, folder), _dictionary(spark, folder)
    )


def match_window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Matched counts and lags for windows of 30, 60, 90, 180 and 365 days."""
    return matching.match_window_sensitivity(
        _outbreaks(spark, folder), _recalls(spark, folder), _dictionary(spark, folder)
    )


def _gold(spark: SparkSession, folder: str, matched: str | None, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    rows = spark.table(matched) if matched else _matched(spark, folder)
    return publish(build(rows), "gold", build.__name__)


def mart_lag_by_pathogen(spark: SparkSession, folder: str, matched: str | None = None) -> DataFrame:
    """Lag per pathogen, published as a gold table."""
    mart = _gold(spark, folder, matched, summaries.mart_lag_by_pathogen)
    return summaries.by_lag(mart, ["pathogen_category", "primary_pathogen"])


def mart_lag_by_year(spark: SparkSession, folder: str, matched: str | None = None) -> DataFrame:
    """Lag per outbreak year, published as a gold table."""
    return _gold(spark, folder, matched, summaries.mart_lag_by_year).orderBy("outbreak_year")


def mart_lag_by_food_category(spark: SparkSession, folder: str, matched: str | None = None) -> DataFrame:
    """Lag per food category, published as a gold table."""
    mart = _gold(spark, folder, matched, summaries.mart_lag_by_food_category)
    return summaries.by_lag(mart, ["food_category", "pathogen_category"])


def mart_recall_severity(spark: SparkSession, folder: str, matched: str | None = None) -> DataFrame:
    """Lag per recall class, published as a gold table."""
    mart = _gold(spark, folder, matched, summaries.mart_recall_severity)
    return summaries.by_lag(mart, ["classification", "is_high_severity", "pathogen_category"])


def lag_marts(spark: SparkSession, folder: str) -> DataFrame:
    """All four gold marts from one match; the rows of each."""
    earliest_match(spark, folder)
    rows = None
    for mart in (mart_lag_by_pathogen, mart_lag_by_year, mart_lag_by_food_category, mart_recall_severity):
        built = mart(spark, folder, "silver.int_outbreak_recall_matched")
        count = built.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(mart.__name__).alias("mart"), "rows")
        rows = count if rows is None else rows.unionByName(count)
    return rows


def lag_by_pathogen_category(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.lag_by_pathogen_category(_matched(spark, folder))


def lag_by_era(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.lag_by_era(_matched(spark, folder))


def slowest_food_categories(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.slowest_food_categories(_matched(spark, folder))


def lag_by_pathogen_year(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.lag_by_pathogen_year(_matched(spark, folder))


def lag_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.lag_by_state(_matched(spark, folder))


def illness_weighted_lag(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.illness_weighted_lag(_matched(spark, folder))


def lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.lag_histogram(_matched(spark, folder))


def lag_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.lag_rolling_mean(_matched(spark, folder))


def lag_trend(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.lag_trend(_matched(spark, folder))


def recall_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.recall_fanout(_matched(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine data checks on the staged tables."""
    return quality.quality_report(_recalls(spark, folder), _outbreaks(spark, folder))


def check_failure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The staged rows behind each failed data check."""
    return quality.check_failure_rows(_recalls(spark, folder), _outbreaks(spark, folder))


def recall_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw recall rows set aside, with the rule each one fails."""
    return _set_aside(quality.recall_quarantine(_raw_recalls(spark, folder)), "recalls")


def outbreak_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw food outbreak rows set aside, with the rule each one fails."""
    return _set_aside(quality.outbreak_quarantine(read_table(spark, folder, OUTBREAK_RAW)), "outbreaks")


def _set_aside(rows: DataFrame, name: str) -> DataFrame:
    """Publishes quarantined rows as ``quarantine.<name>`` and logs the count of each reason."""
    kept = publish(rows, "quarantine", name)
    for r in quality.reason_counts(kept).collect():
        log.info("quarantine.%s: %s rows, %s", name, r["rows"], r["reason"])
    return kept


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest text of every raw column."""
    return quality.column_profile(
        {
            "recall_raw": read_table(spark, folder, RECALL_RAW),
            "outbreak_raw": read_table(spark, folder, OUTBREAK_RAW),
        }
    )


def _raw_recalls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECALL_RAW)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(_raw_recalls(spark, folder))


def _fetched(spark: SparkSession, folder: str) -> DataFrame:
    return versions.fetched_current(pages.page_records(read_table(spark, folder, RECALL_PAGES)))


def recall_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each recall number across the raw loads."""
    return _current(spark, folder)


def recall_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each recall with their validity intervals."""
    return versions.change_history(_raw_recalls(spark, folder))


def recall_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a recall's classification between successive versions."""
    return versions.restatements(versions.change_history(_raw_recalls(spark, folder)))


def recall_upsert_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The current recall table after merging the latest fetch into it by recall number.

    The table is built from the raw loads if ``root`` does not hold it yet.
    """
    table = f"{(root or run_folder(spark, 'recall_upsert_merge')).rstrip('/')}/current_recalls"
    if versioned.latest(spark, table) is None:
        versions.write_current_table(_current(spark, folder), table)
    log.info("current recalls: %s", versions.upsert_into(table, _fetched(spark, folder)))
    return versions.read_current_table(spark, table)


def recall_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed, unchanged and absent recalls of the latest fetch, naming changed fields."""
    return versions.snapshot_diff(_current(spark, folder), _fetched(spark, folder))


def load_volume_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exact repeats and new recall numbers per weekly load of both raw tables."""
    return loads.load_volume(
        {"recall_raw": _raw_recalls(spark, folder), "outbreak_raw": read_table(spark, folder, OUTBREAK_RAW)},
        {"recall_raw": "recall_number", "outbreak_raw": None},
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls that reached the raw table more than 60 days after initiation."""
    return loads.late_arrivals(_raw_recalls(spark, folder))


def stale_ongoing_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Current recalls still ongoing more than 730 days after initiation."""
    raw_recalls = _raw_recalls(spark, folder)
    return loads.stale_ongoing(versions.latest_versions(raw_recalls), raw_recalls)


def recall_termination_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long terminated food recalls stayed open, per classification."""
    return loads.termination_time(_current(spark, folder))


def classification_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Days from initiation to centre classification per initiation year."""
    return loads.classification_delay(_current(spark, folder))


def _recalls_with_events(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_recalls(_raw_recalls(spark, folder), keep=("event_id",))


def firm_name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each recalling firm with a shared key and display name."""
    return firms.firm_names(_raw_recalls(spark, folder))


def firm_recall_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls, events, Class I recalls and date span per firm, spellings merged."""
    return firms.firm_summary(_recalls_with_events(spark, folder), firms.firm_names(_raw_recalls(spark, folder)))


def top_firms_by_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 firms with the most food recalls."""
    return firms.top_firms(firm_recall_summary(spark, folder))


def event_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Size, firms, date span and severity per recall event."""
    return recalls.event_rollup(_recalls_with_events(spark, folder))


def recalls_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Food recalls per initiation month and classification."""
    return recalls.recalls_by_month(_recalls(spark, folder))


def distribution_states(spark: SparkSession, folder: str) -> DataFrame:
    """Food recalls per US state named in the distribution pattern, plus nationwide."""
    return recalls.distribution_states(_recalls(spark, folder))


def keyword_tag_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Recall keywords found in each staged recall's reason."""
    return recalls.keyword_tag_recalls(_recalls(spark, folder), _dictionary(spark, folder))


def keyword_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls whose reasons hold keywords of several pathogen categories."""
    return recalls.keyword_ambiguity(_recalls(spark, folder), _dictionary(spark, folder))


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Outbreaks and recalls each dictionary row tags."""
    return recalls.dictionary_coverage(_outbreaks(spark, folder), _recalls(spark, folder), _dictionary(spark, folder))


def keyword_tag_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged outbreak paired with the dictionary rows its etiology matches."""
    return outbreaks.keyword_tag_outbreaks(_outbreaks(spark, folder), _dictionary(spark, folder))


def outbreak_pathogens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pathogen listed in each staged outbreak."""
    return outbreaks.outbreak_pathogens(_outbreaks(spark, folder))


def outbreak_state_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outbreaks, illnesses and deaths per state and year."""
    return outbreaks.state_year_counts(_outbreaks(spark, folder))


def outbreaks_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Outbreaks and illnesses per year and tagged pathogen category."""
    return outbreaks.outbreaks_by_year_category(_outbreaks(spark, folder), _dictionary(spark, folder))


def outbreak_severity_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitalisation and death rates per tagged pathogen category."""
    return outbreaks.severity_rates(_outbreaks(spark, folder), _dictionary(spark, folder))


def untagged_etiologies(spark: SparkSession, folder: str) -> DataFrame:
    """Etiology texts no dictionary keyword covers."""
    return outbreaks.untagged_etiologies(_outbreaks(spark, folder), _dictionary(spark, folder))


def _outbreaks_and_match(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, Dictionary]:
    return _outbreaks(spark, folder), _matched(spark, folder), Dictionary(_dictionary(spark, folder))


def matched_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of keyword-tagged outbreaks per year that found a recall in the window."""
    staged, matched, d = _outbreaks_and_match(spark, folder)
    return outbreaks.matched_share_by_year(staged, matched, d)


def unmatched_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged outbreaks that got no recall, with the reason."""
    staged, matched, d = _outbreaks_and_match(spark, folder)
    return outbreaks.unmatched_outbreaks(staged, matched, d)


def lag_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of lag per pathogen category."""
    return estimates.lag_percentiles(_matched(spark, folder))


def distinct_firms_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct firm names per recall year, with exact distinct recalls."""
    return estimates.distinct_firms(_recalls(spark, folder))


def lag_mean_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lag per pathogen category from a 10% Bernoulli sample of matched outbreaks."""
    return estimates.sampled_mean_lag(_matched(spark, folder))


def shared_recall_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Outbreaks grouped into clusters linked through shared candidate recalls."""
    return clusters.recall_clusters(_outbreaks(spark, folder), _recalls(spark, folder), _dictionary(spark, folder))


def lag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted days to recall for each matched outbreak, with a held-out share."""
    return models.lag_model(_matched(spark, folder))


def recall_reason_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Pathogen category predicted for recall reasons the keywords do not catch."""
    return models.reason_classifier(_recalls(spark, folder), _dictionary(spark, folder))


def incremental_stage_recalls(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage the raw recall loads that ``root`` does not hold yet, one by one; all staged rows."""
    table = root or run_folder(spark, "incremental_stage_recalls")
    raw_recalls = _raw_recalls(spark, folder)
    incremental.stage_all_loads(raw_recalls, table)
    return incremental.read_staged(spark, table)


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside per raw table and reason by the two quarantine steps."""
    recall_side = quality.reason_counts(quality.recall_quarantine(_raw_recalls(spark, folder)))
    outbreak_side = quality.reason_counts(quality.outbreak_quarantine(read_table(spark, folder, OUTBREAK_RAW)))
    return (
        recall_side.select(F.lit("recall_raw").alias("table_name"), "reason", "rows")
        .unionByName(outbreak_side.select(F.lit("outbreak_raw").alias("table_name"), "reason", "rows"))
        .orderBy("table_name", "reason")
    )


def lag_by_firm(spark: SparkSession, folder: str) -> DataFrame:
    """Recall lag per recalling firm, spellings merged, over matched outbreaks."""
    return summaries.lag_by_firm(_matched(spark, folder), firms.firm_names(_raw_recalls(spark, folder)))


def recall_reason_allergen_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of food recalls per year that name an allergen, and no pathogen, as the reason."""
    return recalls.allergen_share(_current(spark, folder), _dictionary(spark, folder))


def _waiting(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    outbreak_rows = staging.dated_outbreaks(read_table(spark, folder, OUTBREAK_RAW))
    return outbreak_rows, _recalls(spark, folder), _dictionary(spark, folder)


def match_chance_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Share of outbreaks with a recall after them against the share with one before them."""
    return waits.match_chance_baseline(*_waiting(spark, folder))


def recall_wait_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of outbreaks that still wait for a recall, day by day, per category and era."""
    return waits.recall_wait_curve(*_waiting(spark, folder))


def lag_as_known_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Lag per pathogen category as it stood after each weekly load."""
    loads = _raw_recalls(spark, folder).select("ingested_at").union(read_table(spark, folder, OUTBREAK_RAW).select("ingested_at"))
    return waits.lag_as_known_by_load(*_waiting(spark, folder), loads)


def outbreak_recall_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per outbreak the days on which candidate recalls began, with their numbers."""
    return waits.outbreak_recall_timeline(_outbreaks(spark, folder), _recalls(spark, folder), _dictionary(spark, folder))


def recall_archive_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """One lasting recall table from all recorded fetches, published as ``silver.recall_archive``."""
    replies = read_table(spark, folder, RECALL_FETCHES)
    kept = archive.archive_of(pages.page_records(replies), pages.fetch_dates(replies))
    return publish(archive.archived_recalls(kept), "silver", "recall_archive")


def keyword_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary rows that would link more outbreaks to recalls."""
    return suggestions.keyword_suggestions(*_waiting(spark, folder))


def match_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each candidate recall belongs to its outbreak."""
    return likelihood.match_probability(_outbreaks(spark, folder), _recalls(spark, folder), _dictionary(spark, folder))
