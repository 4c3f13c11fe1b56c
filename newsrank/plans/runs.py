"""Whole runs: the daily recommendation run, its resumption after a stop,
the dated history of deliverables and the append of a new client batch."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from newsrank import config, schemas
from newsrank.plans.recommend import Recommender
from newsrank.sources.csv import export_csv, read_csv_by_header
from newsrank.sources.lexicon import read_lexicon_json
from newsrank.sources.scratch import write_scratch
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs

STAGES = (
    "pair_counts",
    "categorized_pairs",
    "categorization_deliverable",
    "pair_signals",
    "ranked_pairs",
    "recommendation_deliverable",
)
DELIVERABLES = ("categorization_deliverable", "recommendation_deliverable")


def daily_recommendation_run(
    inputs: Inputs,
    store: StageStore,
    settings: config.Settings = config.DEFAULT,
    run_id: str | None = None,
) -> DataFrame:
    """Run every stage for one ``as_of`` and return the recommendation deliverable.

    Each stage is written as a new version and committed only once complete,
    with its column statistics; both deliverables are also exported as CSV.
    Stages already committed under the same ``run_id`` are reused, so calling
    this again with the ``run_id`` of a stopped run finishes that run: a
    half-written stage was never committed and is rebuilt from scratch.
    """
    run_id = run_id or uuid.uuid4().hex
    r = Recommender(inputs, settings, store, run_id=run_id, collect_stats=True)
    for stage in STAGES:
        r.stage(stage)
    for name in DELIVERABLES:
        export = f"csv_{name}"
        if not store.has(export, run_id):
            path = f"{store.root}/exports/{run_id}/{name}-{uuid.uuid4().hex[:8]}"
            export_csv(store.read(name, run_id), path)
            store.commit(export, path.rsplit("/", 1)[-1], run_id, store.read(name, run_id).count(), [])
    return store.read("recommendation_deliverable", run_id)


def run_from_files(
    spark: SparkSession,
    companies: str,
    client_news: str,
    news_articles: str,
    topic_lexicon: str,
    store: StageStore,
    settings: config.Settings = config.DEFAULT,
) -> DataFrame:
    """``daily_recommendation_run`` on inputs as they are delivered: three CSV
    files (or folders of them) with a header line, and a JSON object from topic
    to its ordered terms.

    The CSV inputs are stored as tables first. The run reads them several
    times, and CSV with line breaks inside fields is slow to parse and can't be
    split, while the stored tables can.
    """
    paths = {"companies": companies, "client_news": client_news, "news_articles": news_articles}
    tables = {
        name: write_scratch(read_csv_by_header(spark, path, schemas.INPUTS[name]), name) for name, path in paths.items()
    }
    inputs = Inputs(spark, topic_lexicon=read_lexicon_json(spark, topic_lexicon), **tables)
    return daily_recommendation_run(inputs, store, settings)


def committed_stages(store: StageStore, run_id: str) -> list[str]:
    """Stages of ``run_id`` that are complete (committed)."""
    return [s for s in STAGES if store.has(s, run_id)]


def resume_run(inputs: Inputs, store: StageStore, run_id: str, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Finish a run that stopped part-way: committed stages are kept,
    anything else is rebuilt, never appended to."""
    return daily_recommendation_run(inputs, store, settings, run_id)


def record_history(history_path: str, deliverable: DataFrame, run_date: dt.date) -> None:
    """Store the deliverable as the snapshot of ``run_date`` in a history
    partitioned by run date; only that date's partition is replaced, also by
    an empty deliverable."""
    deliverable.write.mode("overwrite").parquet(f"{history_path}/run_date={run_date.isoformat()}")


HISTORY_COLUMNS = ["run_date", "team", "client_id", "article_id", "participation", "category", "rank"]


def read_history(spark, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def append_client_batch(
    store: StageStore,
    inputs: Inputs,
    batch: DataFrame,
    settings: config.Settings = config.DEFAULT,
    name: str = "pair_counts",
) -> DataFrame:
    """Append the base-table rows of the clients in ``batch`` (a frame with
    ``client_id``) that are not in the stored base table yet; clients already
    present are skipped, so running a batch twice adds nothing."""
    wanted = batch.select("client_id").distinct()
    if store.has(name):
        present = store.read(name).select("client_id").distinct()
        wanted = wanted.join(present, "client_id", "left_anti")
    new_companies = inputs.companies.join(wanted, "client_id", "left_semi")
    new_links = inputs.client_news.join(wanted, "client_id", "left_semi")
    rows = Recommender(inputs.replace(companies=new_companies, client_news=new_links), settings).pair_counts_plan()
    if wanted.limit(1).count() == 0:
        return store.read(name)
    return store.append(rows, name)
