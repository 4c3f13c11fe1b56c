"""Deliverables kept current while article changes stream in.

The state is one table of narrow pairs, the counts that their signals rest on,
and the version of every changed article. A micro-batch looks up which of its
changes are newer than what is known, counts the texts of those articles alone,
replaces their pairs, and adds the difference to the counts: no unchanged text
and no older change is read again. A single change can move percentiles and so
the ranks of any client, which is why ranks are written anew after each batch,
from the narrow pairs and the stored counts.

Every table of a batch is committed before the batch itself, and a batch always
starts from the last complete one before it. A batch that stopped part-way and
runs again therefore leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrank import config, schemas
from newsrank.operators import clean, scoring
from newsrank.operators.signals import SIGNAL_COLUMNS, pair_signals, signal_counts
from newsrank.plans.recommend import Recommender
from newsrank.sources.scratch import write_scratch
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs
from newsrank.streaming.articles import winning_changes

VERSION = ["version_time", "update_id"]


class LiveDeliverables:
    """The two deliverables over ``inputs`` and all article changes so far."""

    def __init__(self, inputs: Inputs, store: StageStore, settings: config.Settings = config.DEFAULT, ranked: bool = True):
        """``ranked`` also keeps the recommendations current, not the categories alone."""
        self.store = store
        self.settings = settings
        self.ranked = ranked
        self.inputs = inputs.replace(
            companies=write_scratch(clean.clean_companies(inputs.companies), "companies").select(*schemas.COMPANIES.fieldNames()),
            client_news=write_scratch(clean.distinct_links(inputs.client_news), "links"),
        )
        self.patterns = Recommender(inputs, settings).patterns

    def _pairs(self, inputs: Inputs) -> DataFrame:
        """Categorised pairs with the columns that deliverables and signals need."""
        run = Recommender(inputs, self.settings)
        run.__dict__["patterns"] = self.patterns
        return run.categorized.select(*[c for c in SIGNAL_COLUMNS if c != "article_date"], "participation", "category", *[f"{k}_index" for k in self.settings.topic_keys])

    def _complete(self, batch: int) -> int:
        """The last complete batch before ``batch``."""
        done = self.store.commits().where("table_name = 'batch'").select(F.col("run_id").cast("int").alias("n"))
        return done.where(F.col("n") < batch).agg(F.max("n")).head()[0]

    def _commit(self, batch: int, pairs: DataFrame, counts: DataFrame | None, versions: DataFrame) -> None:
        write = lambda df, name: self.store.write(df, name, run_id=str(batch))
        write(versions, "versions")
        pairs = write(pairs, "pairs")
        write(scoring.categorization_deliverable(pairs, self.settings.team), "categorization_deliverable")
        if self.ranked:
            counts = write(signal_counts(pairs, self.settings) if counts is None else counts, "counts")
            signals = pair_signals(pairs, self.settings.as_of, self.settings, counts)
            ranked = scoring.rank_pairs(signals, self.settings, scoring.DELIVERED_COLUMNS)
            write(scoring.recommendation_deliverable(ranked, self.settings.team), "recommendation_deliverable")
        self.store.commit("batch", str(batch), str(batch), 0, [])

    def prepare(self) -> None:
        """Store the deliverables as they are before the first change."""
        if not self.store.has("batch"):
            none = winning_changes(self.store.spark.createDataFrame([], schemas.ARTICLE_UPDATES)).select("article_id", *VERSION)
            self._commit(-1, self._pairs(self.inputs), None, none)

    def apply(self, updates: DataFrame, batch: int) -> None:
        """Bring the deliverables up to date with the changes of one micro-batch."""
        before = str(self._complete(batch))
        pairs, versions = self.store.read("pairs", before), self.store.read("versions", before)
        known = versions.select("article_id", F.struct(*VERSION).alias("known"))
        newer = winning_changes(updates).join(known, "article_id", "left").where(F.col("known").isNull() | (F.struct(*VERSION) > F.col("known")))
        newer = write_scratch(newer.drop("known"), "newer-changes")
        ids = newer.select("article_id")
        current = newer.where("op = 'upsert'").select(*schemas.NEWS_ARTICLES.fieldNames())
        links = self.inputs.client_news.join(ids, "article_id", "left_semi")
        added = write_scratch(self._pairs(self.inputs.replace(news_articles=current, client_news=links)), "added-pairs")
        counts = None
        if self.ranked:
            removed = signal_counts(pairs.join(ids, "article_id", "left_semi"), self.settings).withColumn("n", -F.col("n"))
            every = self.store.read("counts", before).unionByName(signal_counts(added, self.settings)).unionByName(removed)
            counts = every.groupBy("measure", "source", "value").agg(F.sum("n").alias("n")).where("n > 0")
        latest = versions.join(ids, "article_id", "left_anti").unionByName(newer.select("article_id", *VERSION))
        self._commit(batch, pairs.join(ids, "article_id", "left_anti").unionByName(added), counts, latest)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Apply all changes that ``feed`` now holds, from the stored progress on."""
        self.prepare()
        writer = feed.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.store.root}/_progress")
        return writer.trigger(availableNow=True).start()

    def deliverable(self, name: str) -> DataFrame:
        """``categorization_deliverable`` or ``recommendation_deliverable`` after the last complete batch."""
        return self.store.read(name, str(self._complete(1 << 31)))
