"""Entry points: one function per job, each taking a SparkSession and the
folder that holds the input tables (``<folder>/<table>.parquet``).

Jobs that write tables write them under a new folder below the session's
``spark.checkpoint.dir``; the returned DataFrame reads the written result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.functions.dates import utc_date
from newsrank import config
from newsrank.operators import (
    backtest,
    classify,
    clean,
    components,
    counts,
    editors,
    feedback,
    learn,
    name_search,
    quality,
    regex_mentions,
    reports,
    scoring,
    sessions,
    signals,
    similarity,
    sketches,
    stories,
    versions,
    vocabulary,
)
from newsrank.sources.csv import export_csv, read_csv
from newsrank.plans import runs
from newsrank.plans.deliveries import deliver_changes
from newsrank.plans.digests import ClientDigests
from newsrank.plans.live import LiveDeliverables
from newsrank.plans.recommend import Recommender
from newsrank.session import scratch_folder
from newsrank.sources import catalog, lexicon
from newsrank.sources.scratch import write_scratch
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs
from newsrank.streaming import arrivals
from newsrank.streaming import feedback as fb_stream
from newsrank.streaming.alerts import ClientAlerts
from newsrank.streaming.articles import ArticleChangeLog
from newsrank.streaming.feedback import FeedbackSink
from newsrank.streaming.labels import LabelConsensus
from newsrank.streaming.sources import run_available, stream_input, table_glob


REUSED = frozenset({"categorized_pairs"})


def recommender(
    spark: SparkSession,
    data_dir: str,
    job: str,
    settings: config.Settings = config.DEFAULT,
    materialize: frozenset[str] = REUSED,
) -> Recommender:
    """A recommender over the inputs in ``data_dir`` writing to a new folder.

    Only the categorised pairs (the text-counting stage, read by several
    later branches) and the stages named in ``materialize`` are written.
    """
    store = StageStore(spark, scratch_folder(spark, job))
    return Recommender(Inputs(spark, data_dir), settings, store, materialize=materialize)


def _dated(as_of, team: str = config.DEFAULT.team) -> config.Settings:
    """Default settings for the run date ``as_of`` (a date or ISO text) and the team tag."""
    return config.DEFAULT.with_(as_of=config.as_date(as_of), team=team)


AS_OF = config.DEFAULT.as_of
TEAM = config.DEFAULT.team


def _final(r: Recommender, name: str, attribute: str, csv: bool = False) -> DataFrame:
    """Write stage ``name`` of ``r`` as the job's result (and export it as CSV)."""
    written = r.store.write(getattr(r, attribute), name)
    if csv:
        export_csv(written, f"{r.store.root}/csv/{name}")
    return written


# -- cleaned inputs ------------------------------------------------------
def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client master, one row per client, with the name normalised for matching."""
    return clean.clean_companies(Inputs(spark, data_dir).companies)


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, one row per id, with coerced text, source and parsed date."""
    return clean.clean_articles(Inputs(spark, data_dir).news_articles)


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candidate links whose client and article exist."""
    i = Inputs(spark, data_dir)
    return clean.clean_links(i.client_news, i.companies, i.news_articles)


def lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic lexicon, one row per term with its position."""
    return lexicon.lexicon_terms(Inputs(spark, data_dir).topic_lexicon)


# -- counting ------------------------------------------------------------
def article_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic term hits in title and body of every article."""
    i = Inputs(spark, data_dir)
    patterns = lexicon.topic_patterns(i.topic_lexicon)
    return counts.article_topic_counts(clean.clean_articles(i.news_articles), patterns)


def topic_term_counts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic term hits without plural endings (whole words only)."""
    i = Inputs(spark, data_dir)
    patterns = lexicon.topic_patterns(i.topic_lexicon, plural_endings=())
    return counts.article_topic_counts(clean.clean_articles(i.news_articles), patterns)


def pair_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client name, subsector and industry-group hits for every valid link."""
    i = Inputs(spark, data_dir)
    links = clean.clean_links(i.client_news, i.companies, i.news_articles)
    return counts.pair_mention_counts(links, clean.clean_companies(i.companies), clean.clean_articles(i.news_articles))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table of pair counts, written to the stage store."""
    return recommender(spark, data_dir, "pair_counts", materialize=frozenset({"pair_counts"})).pair_counts


def categorized_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with participation, topic flags and indexes, topic and category."""
    return recommender(spark, data_dir, "categorized_pairs").categorized


def categorization_deliverable(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """First deliverable: participation and category of every pair."""
    r = recommender(spark, data_dir, "categorization_deliverable", _dated(AS_OF, team), materialize=frozenset())
    return _final(r, "categorization_deliverable", "categorization_deliverable", csv=True)


def article_dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic indexes and dominant topic of every article."""
    i = Inputs(spark, data_dir)
    patterns = lexicon.topic_patterns(i.topic_lexicon)
    topic_counts = counts.article_topic_counts(clean.clean_articles(i.news_articles), patterns)
    return classify.article_dominant_topic(topic_counts)


# -- signals and ranking -------------------------------------------------
def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair volume and percentile rank by volume of every source."""
    return signals.source_reliability(recommender(spark, data_dir, "source_reliability").categorized)


def article_recency(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Recency of every linked article relative to the oldest one."""
    r = recommender(spark, data_dir, "article_recency", _dated(as_of))
    return signals.article_recency(r.categorized, r.settings.as_of)


def pair_signals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Kept pairs with date, topic percentiles, source volume and reliability, recency."""
    return _final(recommender(spark, data_dir, "pair_signals", _dated(as_of)), "pair_signals", "signals")


def ranked_pairs(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Kept pairs scored and ranked within each client."""
    return _final(recommender(spark, data_dir, "ranked_pairs", _dated(as_of)), "ranked_pairs", "ranked")


def recommendation_deliverable(spark: SparkSession, data_dir: str, team: str = TEAM, as_of=AS_OF) -> DataFrame:
    """Second deliverable: every kept pair with its labels and rank."""
    r = recommender(spark, data_dir, "recommendation_deliverable", _dated(as_of, team))
    return _final(r, "recommendation_deliverable", "recommendation_deliverable", csv=True)


def top3_report(spark: SparkSession, data_dir: str, k: int = 3, limit: int = 300, as_of=AS_OF) -> DataFrame:
    """Score breakdown of each client's top three, by client and rank, first 300 rows."""
    return scoring.top_report(recommender(spark, data_dir, "top3_report", _dated(as_of)).top_pairs(k), limit)


def ranking_preview(spark: SparkSession, data_dir: str, limit: int = 300) -> DataFrame:
    """Any 300 ranked rows, ten columns."""
    return scoring.ranking_preview(recommender(spark, data_dir, "ranking_preview").ranked, limit)


def client_recommendations(
    spark: SparkSession, data_dir: str, client_id: int | None = None, as_of=AS_OF
) -> DataFrame:
    """The ranked list of one client; by default the client with most links."""
    r = recommender(spark, data_dir, "client_recommendations", _dated(as_of))
    if client_id is None:
        top = r.ranked.groupBy("client_id").count().orderBy(F.desc("count"), "client_id").first()
        client_id = top["client_id"] if top else -1
    return scoring.client_recommendations(r.ranked, client_id)


# -- reports over categorised pairs -------------------------------------


def client_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and category: kept pairs and their share."""
    return reports.client_topic_mix(recommender(spark, data_dir, "client_topic_mix").categorized)


def subsector_weekly_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly kept pairs by client subsector and category."""
    r = recommender(spark, data_dir, "subsector_weekly_topics")
    return reports.subsector_weekly_topics(r.categorized, r.companies)


def source_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked articles per source and dominant topic."""
    return reports.source_topic_profile(recommender(spark, data_dir, "source_topic_profile").categorized)


def uncovered_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients without a recommendable article, with the reason."""
    r = recommender(spark, data_dir, "uncovered_clients")
    return reports.uncovered_clients(r.companies, r.categorized)


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw links that cannot become pairs; written to the store."""
    i = Inputs(spark, data_dir)
    store = StageStore(spark, scratch_folder(spark, "orphan_links"))
    return store.write(clean.orphan_links(i.client_news, i.companies, i.news_articles), "orphan_links")


def article_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked article: linked clients, direct and sector hits."""
    return reports.article_reach(recommender(spark, data_dir, "article_reach").categorized)


def composite_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation and topic joined by a bar, or discarded."""
    return classify.composite_label(recommender(spark, data_dir, "composite_label").categorized)


def label_audit_sample(
    spark: SparkSession,
    data_dir: str,
    participation: str = config.CLIENT,
    topic: str = "Macroeconomia",
    category: str = "Macroeconomia",
    limit: int = 100,
) -> DataFrame:
    """First 100 pairs (by client, article) with the given three labels."""
    r = recommender(spark, data_dir, "label_audit_sample")
    return reports.label_audit_sample(r.categorized, participation, topic, category, limit)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and clients per label combination."""
    return reports.label_distribution(recommender(spark, data_dir, "label_distribution").categorized)


def client_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with a recommendable article, and all clients."""
    r = recommender(spark, data_dir, "client_coverage")
    return reports.client_coverage(r.categorized, r.companies)


def distinct_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised client names among the pairs."""
    return reports.distinct_client_names(recommender(spark, data_dir, "distinct_client_names").categorized)


def client_source_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: distinct sources of kept pairs and the top source's share."""
    return reports.client_source_diversity(recommender(spark, data_dir, "client_source_diversity").signals)


def daily_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recommendable articles per article date and category."""
    return reports.daily_category_volume(recommender(spark, data_dir, "daily_category_volume").signals)


def stratified_label_sample(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 7) -> DataFrame:
    """Up to n random pairs per category, for editor review."""
    return reports.stratified_sample(recommender(spark, data_dir, "stratified_label_sample").categorized, n, seed)


def rank_drift_between_dates(
    spark: SparkSession, data_dir: str, as_of_a: str = "2022-09-01", as_of_b: str = "2022-09-15"
) -> DataFrame:
    """Rank and score of each kept pair at two run dates, and the change."""
    a = recommender(spark, data_dir, "rank_drift").at(config.as_date(as_of_a))
    b = a.at(config.as_date(as_of_b))
    return reports.rank_drift(a.ranked, b.ranked)


def table_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics stored with the categorised table when it is written."""
    r = recommender(spark, data_dir, "table_column_statistics")
    r.collect_stats = True
    r.__dict__.pop("categorized", None)
    r.categorized
    return r.store.statistics("categorized_pairs")


def deliverable_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorisation deliverable written as CSV, read back and compared."""
    r = recommender(spark, data_dir, "deliverable_csv_export", materialize=frozenset({"categorization_deliverable"}))
    deliverable = r.categorization_deliverable
    path = f"{r.store.root}/csv/categorization_deliverable"
    export_csv(deliverable, path)
    back = read_csv(spark, path, deliverable.schema)
    if not (back.exceptAll(deliverable).isEmpty() and deliverable.exceptAll(back).isEmpty()):
        raise ValueError(f"the CSV files in {path} don't hold the rows that were written")
    return back


def pair_mention_counts_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client terms counted as Python regular expressions, as the prototype did."""
    i = Inputs(spark, data_dir)
    links = clean.clean_links(i.client_news, i.companies, i.news_articles)
    return regex_mentions.pair_mention_counts_regex(
        links, clean.clean_companies(i.companies), clean.clean_articles(i.news_articles)
    )


def client_mention_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client named in any article, and whether the candidate links know it."""
    i = Inputs(spark, data_dir)
    return name_search.client_mentions(
        clean.clean_articles(i.news_articles), clean.clean_companies(i.companies), clean.distinct_links(i.client_news)
    )


# -- data quality --------------------------------------------------------
def lexicon_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and matches of every lexicon term on its own."""
    i = Inputs(spark, data_dir)
    return quality.lexicon_term_hits(clean.clean_articles(i.news_articles), i.topic_lexicon)


def lexicon_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms occurring more than once in the lexicon, ignoring case."""
    return quality.lexicon_overlap(Inputs(spark, data_dir).topic_lexicon)


def company_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names shared by several client ids."""
    return quality.company_name_collisions(clean.clean_companies(Inputs(spark, data_dir).companies))


def lexicon_candidate_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Words typical of each topic's articles that the lexicon lacks."""
    i = Inputs(spark, data_dir)
    articles = clean.clean_articles(i.news_articles)
    topics = write_scratch(article_dominant_topic(spark, data_dir).select("article_id", "topic"), "article-topics")
    return vocabulary.lexicon_candidates(articles, topics, i.topic_lexicon, k)


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each article and when it was valid."""
    i = Inputs(spark, data_dir)
    return versions.article_version_history(clean.clean_articles(i.news_articles), i.article_updates)


def duplicate_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids in more than one row and their distinct versions."""
    return quality.duplicate_article_versions(Inputs(spark, data_dir).news_articles)


def bad_article_dates(spark: SparkSession, data_dir: str, as_of: str = "2022-09-01") -> DataFrame:
    """Quarantine of articles with missing, malformed, future or inverted dates."""
    i = Inputs(spark, data_dir)
    store = StageStore(spark, scratch_folder(spark, "bad_article_dates"))
    bad = quality.bad_article_dates(clean.clean_articles(i.news_articles), config.as_date(as_of))
    return store.write(bad, "bad_article_dates")


def bad_article_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of articles whose URL yields no source."""
    i = Inputs(spark, data_dir)
    store = StageStore(spark, scratch_folder(spark, "bad_article_urls"))
    return store.write(quality.bad_article_urls(clean.clean_articles(i.news_articles)), "bad_article_urls")


def industry_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct industry descriptions of the client master."""
    return quality.industry_vocabulary(Inputs(spark, data_dir).companies)


def raw_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per raw input; writes quarantines and cleaned inputs."""
    i = Inputs(spark, data_dir)
    store = StageStore(spark, scratch_folder(spark, "raw_input_validation"))
    broken = quality.broken_rows(i.companies, i.client_news, i.news_articles, i.topic_lexicon)
    quarantines = {table: store.write(rows, f"quarantine_{table}") for table, rows in broken.items()}
    report = store.write(quality.violations(quarantines), "input_violations")
    store.write(lexicon.clean_lexicon(i.topic_lexicon), "clean_lexicon")
    store.write(clean.clean_companies(i.companies), "clean_companies")
    store.write(clean.clean_articles(i.news_articles), "clean_articles")
    store.write(clean.clean_links(i.client_news, i.companies, i.news_articles), "clean_links")
    return report


# -- feedback and editors ------------------------------------------------
def clean_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client interactions, one row per event, action normalised."""
    return feedback.clean_feedback(Inputs(spark, data_dir).client_feedback)


def feedback_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client actions on recommended articles, per category."""
    r = recommender(spark, data_dir, "feedback_by_category")
    events = feedback.clean_feedback(r.inputs.client_feedback)
    return feedback.feedback_by_category(events, r.recommendation_deliverable)


def top3_engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, share of its top three recommendations it engaged with."""
    r = recommender(spark, data_dir, "top3_engagement_rate")
    events = feedback.clean_feedback(r.inputs.client_feedback)
    return feedback.top_engagement_rate(events, r.top_pairs(3))


def source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client actions per news source."""
    i = Inputs(spark, data_dir)
    events = feedback.clean_feedback(i.client_feedback)
    return feedback.source_engagement(events, quality.article_sources(i.news_articles))


def editor_label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reconciled editor label per judged pair."""
    return editors.editor_label_consensus(Inputs(spark, data_dir).pair_labels)


def rule_vs_editor_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule labels against editor labels on judged pairs."""
    r = recommender(spark, data_dir, "rule_vs_editor_confusion")
    consensus = editors.editor_label_consensus(r.inputs.pair_labels)
    return editors.rule_vs_editor_confusion(consensus, r.categorized)


# -- approximate aggregates ----------------------------------------------
def approx_clients_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients reached by each source."""
    i = Inputs(spark, data_dir)
    links = clean.clean_links(i.client_news, i.companies, i.news_articles)
    sourced = links.join(quality.article_sources(i.news_articles), "article_id").where(F.col("source").isNotNull())
    return sketches.approx_distinct(sourced, ["source"], "client_id", "clients_estimate")


def approx_daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients interacting each UTC day."""
    events = feedback.clean_feedback(Inputs(spark, data_dir).client_feedback)
    return sketches.approx_distinct(
        events.withColumn("day", utc_date("event_time")), ["day"], "client_id", "clients_estimate"
    )


def approx_topic_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each topic index over kept pairs."""
    r = recommender(spark, data_dir, "approx_topic_index_quantiles")
    return sketches.approx_topic_index_quantiles(reports.kept(r.categorized))


def frequent_body_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent words of the article bodies."""
    return sketches.frequent_words(clean.clean_articles(Inputs(spark, data_dir).news_articles), k)


# -- streams -------------------------------------------------------------
def _article_stream(spark: SparkSession, data_dir: str, root: str) -> ArticleChangeLog:
    """Apply the whole change feed of ``data_dir`` to a change log under ``root``."""
    log = ArticleChangeLog(spark, root)
    feed = stream_input(spark, table_glob(data_dir, "article_updates"), "article_updates")
    run_available(log.start(feed))
    return log


def stream_article_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article table after the change feed, read as a stream, is applied."""
    root = scratch_folder(spark, "stream_article_upserts")
    log = _article_stream(spark, data_dir, root)
    merged = log.merged(clean.clean_articles(Inputs(spark, data_dir).news_articles))
    return StageStore(spark, root).write(merged, "articles")


def _live(spark: SparkSession, data_dir: str, name: str, job: str, settings: config.Settings) -> DataFrame:
    """The deliverable ``name`` after the whole change feed, kept current batch by batch."""
    store = StageStore(spark, scratch_folder(spark, job))
    live = LiveDeliverables(Inputs(spark, data_dir), store, settings, ranked=name == "recommendation_deliverable")
    run_available(live.start(stream_input(spark, table_glob(data_dir, "article_updates"), "article_updates")))
    return live.deliverable(name)


def stream_incremental_categorization(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """Categorisation deliverable kept current by the change feed."""
    return _live(spark, data_dir, "categorization_deliverable", "stream_incremental_categorization", _dated(AS_OF, team))


def stream_recommendation_refresh(spark: SparkSession, data_dir: str, team: str = TEAM, as_of=AS_OF) -> DataFrame:
    """Recommendation deliverable kept current by the change feed."""
    return _live(spark, data_dir, "recommendation_deliverable", "stream_recommendation_refresh", _dated(as_of, team))


ARRIVALS_SCHEMA = "source string, window_start timestamp, window_end timestamp, updates bigint, articles bigint"


def stream_source_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly upserts per source from the change feed, very late ones dropped."""
    root = scratch_folder(spark, "stream_source_arrivals_hourly")
    store = StageStore(spark, root)
    feed = stream_input(spark, table_glob(data_dir, "article_updates"), "article_updates")
    run_available(arrivals.start_hourly_source_arrivals(feed, store, f"{root}/_progress"))
    if not store.has("source_arrivals_hourly"):
        return spark.createDataFrame([], ARRIVALS_SCHEMA)
    return store.read("source_arrivals_hourly")


def _feedback_stream(spark: SparkSession, data_dir: str, job: str, views=None) -> FeedbackSink:
    sink = FeedbackSink(spark, scratch_folder(spark, job), views)
    feed = stream_input(spark, table_glob(data_dir, "client_feedback"), "client_feedback")
    run_available(sink.start(feed))
    return sink


def stream_feedback_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback stream landed exactly once, deduplicated, bad rows left out."""
    sink = _feedback_stream(spark, data_dir, "stream_feedback_sink")
    return sink.events().select(*fb_stream.EVENT_COLUMNS)


def stream_feedback_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and day, counts of each action, from the feedback stream."""
    views = {"daily_counts": (feedback.daily_action_counts, 0, 0)}
    sink = _feedback_stream(spark, data_dir, "stream_feedback_daily_counts", views)
    return sink.view("daily_counts").select("client_id", "day", "opens", "saves", "shares", "dismisses", "events")


def stream_late_feedback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events, events logged over an hour late, worst delay."""
    views = {"late_audit": (feedback.late_feedback_audit, 0, 0)}
    sink = _feedback_stream(spark, data_dir, "stream_late_feedback_audit", views)
    return sink.view("late_audit").select("day", "events", "late_events", "max_delay_seconds")


def _trending_by_day(events: DataFrame) -> DataFrame:
    return sessions.trending_articles(events).withColumn("day", utc_date("window_start"))


def stream_trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five opened articles of every sliding 24-hour window, hourly."""
    views = {"trending": (_trending_by_day, 0, 1)}
    sink = _feedback_stream(spark, data_dir, "stream_trending_articles", views)
    return sink.view("trending").select("window_start", "rank", "article_id", "opens")


def stream_feedback_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client reading sessions (gaps of at most 30 minutes); a late event only
    changes the stored pieces of its own day."""
    views = {"pieces": (sessions.session_pieces, 0, 0), "midnight": (sessions.midnight_articles, 0, 0)}
    sink = _feedback_stream(spark, data_dir, "stream_feedback_sessions", views)
    return sessions.joined_sessions(sink.view("pieces"), sink.view("midnight"))


def stream_pair_labels_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One editor label per judged pair, kept current while judgements stream in."""
    labels = LabelConsensus(spark, scratch_folder(spark, "stream_pair_labels_consensus"))
    run_available(labels.start(stream_input(spark, table_glob(data_dir, "pair_labels"), "pair_labels")))
    return labels.consensus()


def stream_client_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients named in new or changed articles, from the change feed read as a stream."""
    companies = clean.clean_companies(Inputs(spark, data_dir).companies)
    alerts = ClientAlerts(spark, scratch_folder(spark, "stream_client_alerts"), companies)
    run_available(alerts.start(stream_input(spark, table_glob(data_dir, "article_updates"), "article_updates")))
    return alerts.alerts()


# -- whole runs ------------------------------------------------------------
def daily_recommendation_run(spark: SparkSession, data_dir: str, as_of: str = "2022-09-01") -> DataFrame:
    """All stages, both deliverables and their CSV exports for one date."""
    store = StageStore(spark, scratch_folder(spark, "daily_recommendation_run"))
    settings = config.DEFAULT.with_(as_of=config.as_date(as_of))
    return runs.daily_recommendation_run(Inputs(spark, data_dir), store, settings)


def catalog_stage_tables(spark: SparkSession, data_dir: str, team: str = TEAM, as_of=AS_OF) -> DataFrame:
    """Every stage of a run as a catalog table of its name, and the size of each."""
    store = StageStore(spark, scratch_folder(spark, "catalog_stage_tables"))
    run = Recommender(Inputs(spark, data_dir), _dated(as_of, team), store)
    for stage in runs.STAGES:
        catalog.publish(run.stage(stage), stage, f"{store.root}/catalog")
    return catalog.table_sizes(spark, list(runs.STAGES))


def recommendation_history(
    spark: SparkSession, data_dir: str, run_dates: tuple[str, ...] = ("2022-09-01", "2022-09-08", "2022-09-08")
) -> DataFrame:
    """Dated snapshots of the recommendation deliverable, one per run date;
    rerunning a date replaces only its snapshot."""
    base = recommender(spark, data_dir, "recommendation_history")
    history = f"{base.store.root}/history"
    for day in run_dates:
        run = base.at(config.as_date(day))
        runs.record_history(history, run.recommendation_deliverable, config.as_date(day))
    return runs.read_history(spark, history)


MONDAYS = tuple(f"2022-{day}" for day in ("07-04", "07-11", "07-18", "07-25", "08-01", "08-08", "08-15", "08-22", "08-29"))


def recommendation_backtest(spark: SparkSession, data_dir: str, run_dates: tuple[str, ...] = MONDAYS, k: int = 3) -> DataFrame:
    """Whether clients engaged more with their top recommendations than with the rest, on past dates."""
    r = recommender(spark, data_dir, "recommendation_backtest")
    events = feedback.clean_feedback(r.inputs.client_feedback)
    return backtest.engagement_by_date(r.categorized, events, [config.as_date(d) for d in run_dates], k)


def client_digest_run(
    spark: SparkSession, data_dir: str, first: str = "2022-09-01", last: str = "2022-09-07", k: int = 3
) -> DataFrame:
    """A digest for every client and day: its best articles that are new to it."""
    r = recommender(spark, data_dir, "client_digest_run")
    digests = ClientDigests(spark, r.store.root, r.categorized, feedback.clean_feedback(r.inputs.client_feedback))
    start, end = config.as_date(first), config.as_date(last)
    for day in range((end - start).days + 1):
        digests.run(start + dt.timedelta(days=day), k)
    return digests.sent()


def recommendation_delta_export(
    spark: SparkSession, data_dir: str, previous: str = "2022-09-01", current: str = "2022-09-15", team: str = TEAM
) -> DataFrame:
    """What changed in the recommendations from one delivery to the next, after
    the article changes of the feed came in."""
    r = recommender(spark, data_dir, "recommendation_delta_export", _dated(previous, team))
    deliver_changes(r.store, r.recommendation_deliverable, config.as_date(previous))
    log = _article_stream(spark, data_dir, f"{r.store.root}/feed")
    merged = r.store.write(log.merged(r.articles).drop("version_time"), "articles")
    later = r.after_changes(merged, write_scratch(log.changed_ids(), "changed-ids"), _dated(current, team))
    return deliver_changes(r.store, later.recommendation_deliverable, config.as_date(current))


# -- similarity and graph --------------------------------------------------
def near_duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different articles whose bodies are nearly the same text."""
    return similarity.near_duplicates(clean.clean_articles(Inputs(spark, data_dir).news_articles))


def source_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news source, the share of its articles that other sources also print,
    over the crawled news and the agency texts."""
    i = Inputs(spark, data_dir)
    return similarity.source_duplicate_share(clean.clean_articles(i.news_articles.unionByName(i.wire_articles)))


def client_media_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every story that names a client, and how widely both crawls saw it printed."""
    r = recommender(spark, data_dir, "client_media_report")
    articles = clean.clean_articles(r.inputs.news_articles.unionByName(r.inputs.wire_articles))
    needed = articles.select("article_id", "source", "article_date", "body_text")
    return stories.client_media_report(r.categorized, r.store.write(needed, "all_articles"))


def client_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients grouped into components connected through shared articles."""
    i = Inputs(spark, data_dir)
    return components.client_components(clean.clean_links(i.client_news, i.companies, i.news_articles))


# -- learned models -------------------------------------------------------
def _learned(spark: SparkSession, data_dir: str, job: str, field: str, labels, kept_only: bool) -> DataFrame:
    r = recommender(spark, data_dir, job)
    consensus = editors.editor_label_consensus(r.inputs.pair_labels)
    pairs = reports.kept(r.categorized) if kept_only else r.categorized
    pairs = learn.with_core_name_hits(pairs, r.companies, r.articles)
    predicted, metrics = learn.learned_labels(
        pairs, consensus, field, labels, r.settings, model_path=f"{r.store.root}/model"
    )
    r.store.write(metrics, "heldout_metrics")
    return r.store.write(predicted, f"predicted_{field}")


def learned_participation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation learned from editor labels, predicted for every pair."""
    return _learned(spark, data_dir, "learned_participation", "participation", config.PARTICIPATIONS, False)


def learned_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category learned from editor labels, predicted for every kept pair."""
    labels = [c for c in config.DEFAULT.categories if c != config.DISCARDED]
    return _learned(spark, data_dir, "learned_category", "category", labels, True)


def learned_source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source reliability from client engagement and editor agreement, not volume."""
    r = recommender(spark, data_dir, "learned_source_reliability")
    sources = signals.source_reliability(r.categorized)
    events = feedback.clean_feedback(r.inputs.client_feedback).join(
        quality.article_sources(r.inputs.news_articles).where(F.col("source").isNotNull()), "article_id"
    )
    consensus = editors.editor_label_consensus(r.inputs.pair_labels).where(F.col("category").isNotNull())
    judged = consensus.join(
        r.categorized.select("client_id", "article_id", "source", F.col("category").alias("_rule")),
        ["client_id", "article_id"],
    ).where(F.col("source").isNotNull()).withColumn("_agree", F.col("_rule") == F.col("category"))
    return learn.source_reliability_learned(sources, events, judged)


def learned_ranker_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs re-ranked by engagement predicted from client feedback."""
    r = recommender(spark, data_dir, "learned_ranker_from_feedback")
    events = feedback.clean_feedback(r.inputs.client_feedback)
    ranking, metrics = learn.feedback_ranker(r.ranked, events)
    r.store.write(metrics, "heldout_metrics")
    return r.store.write(ranking, "learned_ranking")


def client_article_affinity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlinked articles suggested to each client from latent interaction factors."""
    i = Inputs(spark, data_dir)
    store = StageStore(spark, scratch_folder(spark, "client_article_affinity_factors"))
    events = feedback.clean_feedback(i.client_feedback)
    links = clean.distinct_links(i.client_news)
    suggestions, client_f, article_f = learn.affinity_factors(events, links)
    store.write(client_f, "client_factors")
    store.write(article_f, "article_factors")
    return store.write(suggestions, "suggestions")


def article_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles clustered by their topic-index profile."""
    i = Inputs(spark, data_dir)
    patterns = lexicon.topic_patterns(i.topic_lexicon)
    indexes = classify.article_dominant_topic(counts.article_topic_counts(clean.clean_articles(i.news_articles), patterns))
    return learn.topic_clusters(indexes)


def client_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly category mix per client and its change from the previous week."""
    return reports.client_topic_trend(recommender(spark, data_dir, "client_topic_trend").categorized)
