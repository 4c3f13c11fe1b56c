"""From raw inputs to the categorisation and the ranked recommendations.

``Recommender`` wires the operators into one plan per stage. The text
counting stage is the only expensive one and several branches read its
result (source volumes, maximum age, percentiles, deliverables), so it is
materialised once in a stage store; everything after it is aggregates and
projections over that table.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from newsrank import config
from newsrank.operators import classify, clean, counts, scoring, signals
from newsrank.sources import lexicon
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs


class Recommender:
    """The stages of one run over one set of inputs.

    With a ``store``, stage tables are written there (each write replaces the
    previous version atomically) and later stages read the written tables.
    Without one, every stage is a lazy DataFrame.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: config.Settings = config.DEFAULT,
        store: StageStore | None = None,
        run_id: str | None = None,
        collect_stats: bool = False,
        materialize: frozenset[str] | None = None,
    ):
        self.inputs = inputs
        self.settings = settings
        self.store = store
        self.run_id = run_id
        self.collect_stats = collect_stats
        # Stages written to the store; None writes every stage (a full run).
        self.materialize = materialize

    # -- cleaned inputs -------------------------------------------------
    @cached_property
    def companies(self) -> DataFrame:
        return clean.clean_companies(self.inputs.companies)

    @cached_property
    def articles(self) -> DataFrame:
        return clean.clean_articles(self.inputs.news_articles)

    @cached_property
    def links(self) -> DataFrame:
        """Distinct non-null links; unknown ids drop out in the pair joins."""
        return clean.distinct_links(self.inputs.client_news)

    @cached_property
    def clean_links(self) -> DataFrame:
        return clean.clean_links(self.inputs.client_news, self.inputs.companies, self.inputs.news_articles)

    @cached_property
    def patterns(self) -> dict[str, str]:
        return lexicon.topic_patterns(self.inputs.topic_lexicon, self.settings)

    # -- stages ---------------------------------------------------------
    def stage(self, name: str) -> DataFrame:
        """The stage whose table is called ``name``."""
        return getattr(self, {"categorized_pairs": "categorized", "pair_signals": "signals", "ranked_pairs": "ranked"}.get(name, name))

    def _stage(self, name: str, df: DataFrame, with_stats: bool = False) -> DataFrame:
        if self.store is None or (self.materialize is not None and name not in self.materialize):
            return df
        if self.run_id is not None and self.store.has(name, self.run_id):
            return self.store.read(name, self.run_id)
        return self.store.write(
            df, name, run_id=self.run_id, with_stats=with_stats and self.collect_stats
        )

    def pair_counts_plan(self) -> DataFrame:
        return counts.pair_counts(self.links, self.companies, self.articles, self.patterns, self.settings)

    @cached_property
    def pair_counts(self) -> DataFrame:
        return self._stage("pair_counts", self.pair_counts_plan(), with_stats=True)

    @cached_property
    def categorized(self) -> DataFrame:
        return self._stage(
            "categorized_pairs", classify.categorize(self.pair_counts, self.settings), with_stats=True
        )

    @cached_property
    def categorization_deliverable(self) -> DataFrame:
        return self._stage(
            "categorization_deliverable",
            scoring.categorization_deliverable(self.categorized, self.settings.team),
            with_stats=True,
        )

    @cached_property
    def signals(self) -> DataFrame:
        return self._stage(
            "pair_signals",
            signals.pair_signals(self.categorized, self.settings.as_of, self.settings),
            with_stats=True,
        )

    @cached_property
    def ranked(self) -> DataFrame:
        return self._stage("ranked_pairs", scoring.rank_pairs(self.signals, self.settings), with_stats=True)

    @cached_property
    def recommendation_deliverable(self) -> DataFrame:
        """Reads the ranked pairs where the run stores them anyway; otherwise it
        ranks only the columns that it returns."""
        stored = self.store is not None and (self.materialize is None or "ranked_pairs" in self.materialize)
        ranked = self.ranked if stored else scoring.rank_pairs(self.signals, self.settings, scoring.DELIVERED_COLUMNS)
        return self._stage(
            "recommendation_deliverable",
            scoring.recommendation_deliverable(ranked, self.settings.team),
            with_stats=True,
        )

    def top_pairs(self, k: int = 3) -> DataFrame:
        """Each client's ``k`` best pairs, without ranking the others."""
        return scoring.top_pairs(self.signals, k, self.settings)

    def with_settings(self, **changes) -> "Recommender":
        """A recommender over the same inputs and store with other settings;
        stages that do not depend on the change are not shared (by design:
        each run writes its own tables)."""
        return Recommender(
            self.inputs, self.settings.with_(**changes), self.store, None, self.collect_stats, self.materialize
        )

    def at(self, as_of: dt.date) -> "Recommender":
        """Same inputs and text counts, another run date: only the date-dependent
        stages are recomputed."""
        other = Recommender(
            self.inputs,
            self.settings.with_(as_of=config.as_date(as_of)),
            self.store,
            None,
            self.collect_stats,
            self.materialize,
        )
        other.__dict__["pair_counts"] = self.pair_counts
        other.__dict__["categorized"] = self.categorized
        return other

    def after_changes(self, articles: DataFrame, changed: DataFrame, settings: config.Settings) -> "Recommender":
        """A recommender over ``articles``, the article table of this one after the
        articles in ``changed`` (``article_id``) were replaced, added or deleted.

        Only their texts are counted; the pairs of all others are taken over.
        ``settings`` may differ from this one's in the run date and the team.
        """
        fresh = Recommender(
            self.inputs.replace(
                news_articles=articles.join(changed, "article_id", "left_semi"),
                client_news=self.links.join(changed, "article_id", "left_semi"),
            ),
            settings,
        )
        kept = self.categorized.join(changed, "article_id", "left_anti")
        other = Recommender(
            self.inputs.replace(news_articles=articles), settings, self.store, None, self.collect_stats, self.materialize
        )
        other.__dict__["categorized"] = other._stage("categorized_pairs", kept.unionByName(fresh.categorized), with_stats=True)
        return other
