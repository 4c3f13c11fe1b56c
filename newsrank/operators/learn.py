"""Models learned from editor labels and client feedback, with Spark MLlib.

Every model trains and scores as a distributed MLlib job. Evaluation pairs
are held out by a seeded hash of the pair, so the split is reproducible and
does not depend on partitioning; the held-out labels are never used for
training or for choosing between the model and the rules.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank import config
from newsrank.operators.counts import mention_count_columns, topic_count_columns
from newsrank.functions.text import literal_count
from newsrank.sources.scratch import write_scratch
from newsrank.operators.ranking import percent_rank_table, row_number_within
from newsrank.operators.suggest import best_unlinked


def seeded_fraction(seed: int, *cols) -> Column:
    """A reproducible uniform number in [0, 1) per row, from a seeded hash."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000)) / F.lit(1_000_000.0)


def _one_hot(col: str, labels) -> dict[str, Column]:
    return {f"_{col}_{i}": (F.col(col) == F.lit(v)).cast("double") for i, v in enumerate(labels)}


# Legal-form suffixes of company names in any spelling: S.A., SA, S.A.S., SAS,
# Ltda., LTDA, Ltd., S. en C. — removed to get the name people write in news.
LEGAL_SUFFIX = r"(?U)[\s,]+(?:s\.?\s?a\.?\s?s\.?|s\.?\s?a\.?|ltda\.?|ltd\.?|s\.?\s?en\s?c\.?)(?=\s|$)"


def core_name(name: Column) -> Column:
    """Lower-cased company name without legal-form suffixes, whitespace
    (no-break spaces included) collapsed to single spaces and trimmed."""
    lowered = F.lower(name)
    spaced = F.trim(F.regexp_replace(lowered, r"(?U)\s+", " "))
    return F.trim(F.regexp_replace(spaced, LEGAL_SUFFIX, ""))


def with_core_name_hits(categorized: DataFrame, companies: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``core_title_hits`` / ``core_body_hits``: literal occurrences of the
    client's core name in whitespace-normalised, lower-cased title and body.
    The article text is joined once per pair and dropped after counting."""
    names = companies.select("client_id", core_name(F.col("client_name")).alias("_core"))
    texts = articles.select(
        "article_id",
        F.regexp_replace(F.lower("title_text"), r"(?U)\s+", " ").alias("_t"),
        F.regexp_replace(F.lower("body_text"), r"(?U)\s+", " ").alias("_b"),
    )
    joined = categorized.join(names, "client_id", "left").join(texts, "article_id", "left")
    return joined.withColumns(
        {
            "core_title_hits": literal_count(F.col("_t"), F.col("_core"), lowered=True),
            "core_body_hits": literal_count(F.col("_b"), F.col("_core"), lowered=True),
        }
    ).drop("_core", "_t", "_b")


def pair_features(categorized: DataFrame, settings: config.Settings = config.DEFAULT) -> tuple[DataFrame, list[str]]:
    """Numeric features of each pair: counts, indexes and the rule labels
    one-hot, plus core-name hits when present (see with_core_name_hits)."""
    numeric = mention_count_columns() + topic_count_columns(settings) + [f"{t.key}_index" for t in settings.topics]
    numeric += [c for c in ("core_title_hits", "core_body_hits") if c in categorized.columns]
    hot = {**_one_hot("participation", config.PARTICIPATIONS), **_one_hot("category", settings.categories)}
    df = categorized.select(
        "client_id", "article_id", "participation", "category",
        *[F.log1p(F.col(c).cast("double")).alias(f"_f_{c}") for c in numeric],
        *[expr.alias(name) for name, expr in hot.items()],
    )
    return df, [f"_f_{c}" for c in numeric] + list(hot)


def learned_labels(
    categorized: DataFrame,
    editor: DataFrame,
    field: str,
    labels,
    settings: config.Settings = config.DEFAULT,
    seed: int = 2022,
    holdout: float = 0.2,
    model_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Learn ``field`` ('participation' or 'category') from editor labels.

    Returns (predictions for every row of ``categorized``, metrics). Two
    models see the counts and the rule labels: a decision tree and a logistic
    regression. The one that is right more often on a validation part of the
    training pairs is fitted on all of them, stored at ``model_path`` and used.
    Without two different labels there is nothing to learn, which is an error.
    """
    labels = list(labels)
    index = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(float(i)))])
    name = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(float(i)), F.lit(v))])
    feats, feature_cols = pair_features(categorized, settings)
    feats = write_scratch(feats, "features")  # every fit and score below reads them
    judged = (
        editor.where(F.col(field).isin(labels))
        .select("client_id", "article_id", F.col(field).alias("_editor"))
        .join(feats, ["client_id", "article_id"])
        .withColumn("label", F.try_element_at(index, F.col("_editor")))
        .withColumn("_u", seeded_fraction(seed, F.col("client_id"), F.col("article_id")))
    )
    judged = write_scratch(judged, "judged")
    train = judged.where(F.col("_u") >= holdout)
    test = judged.where(F.col("_u") < holdout)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    learners = {
        "tree": DecisionTreeClassifier(maxDepth=6, seed=seed),
        "logistic regression": LogisticRegression(maxIter=60, regParam=0.02),
    }

    def accuracy(df: DataFrame, predicted: Column) -> float:
        row = df.agg(F.avg((predicted == F.col("_editor")).cast("double"))).first()[0]
        return float(row) if row is not None else 0.0

    inner = F.col("_u") < holdout + (1 - holdout) * 0.25
    fit_part, check_part = train.where(~inner), train.where(inner)
    guess = F.try_element_at(name, F.col("prediction"))

    def right(learner) -> float:
        return accuracy(Pipeline(stages=[assembler, learner]).fit(fit_part).transform(check_part), guess)

    if train.select("label").distinct().count() < 2:
        raise ValueError(f"editors gave fewer than two different values of {field}")
    learnable = fit_part.select("label").distinct().count() > 1
    chosen = max(learners, key=lambda k: right(learners[k])) if learnable else "tree"
    model = Pipeline(stages=[assembler, learners[chosen]]).fit(train)
    if model_path:
        model.write().save(model_path)
    predicted = model.transform(feats).select("client_id", "article_id", guess.alias(f"predicted_{field}"))
    metrics_rows = [(chosen, accuracy(model.transform(test), guess), accuracy(test, F.col(field)), test.count())]
    metrics = categorized.sparkSession.createDataFrame(
        metrics_rows, "chosen string, heldout_accuracy double, rule_accuracy double, heldout_pairs long"
    )
    return predicted, metrics


def source_reliability_learned(
    signals_sources: DataFrame,
    events_with_source: DataFrame,
    judged: DataFrame,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Per source: volume percentile, smoothed engagement rate of delivered
    feedback, smoothed agreement of rule categories with editors, and their
    combination ranked as a percentile (``learned_reliability``).

    Rates are shrunk towards the global rate with ``prior_strength`` pseudo
    observations (empirical Bayes), so a source with few events stays near the
    average instead of at 0 or 1.
    """
    fb = events_with_source.groupBy("source").agg(
        F.count(F.lit(1)).alias("feedback_events"),
        F.count(F.when(F.col("action").isin(*config.ENGAGED_ACTIONS), 1)).alias("_pos"),
    )
    lb = judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("judged_pairs"), F.count(F.when(F.col("_agree"), 1)).alias("_ok")
    )
    g_fb = fb.agg((F.sum("_pos") / F.sum("feedback_events")).alias("r")).first()["r"] or 0.5
    g_lb = lb.agg((F.sum("_ok") / F.sum("judged_pairs")).alias("r")).first()["r"] or 0.5
    out = (
        signals_sources.join(fb, "source", "left")
        .join(lb, "source", "left")
        .fillna(0, ["feedback_events", "_pos", "judged_pairs", "_ok"])
        .withColumn("engagement_rate", (F.col("_pos") + prior_strength * g_fb) / (F.col("feedback_events") + prior_strength))
        .withColumn("label_agreement", (F.col("_ok") + prior_strength * g_lb) / (F.col("judged_pairs") + prior_strength))
        .withColumn("_q", F.col("engagement_rate") * F.col("label_agreement"))
    )
    pct = percent_rank_table(out, [], "_q", "learned_reliability")
    ranked = out.join(pct, "_q")
    return ranked.select(
        "source", "source_count", F.col("source_reliability").alias("volume_reliability"),
        F.col("feedback_events").cast("long"), "engagement_rate", F.col("judged_pairs").cast("long"),
        "label_agreement", "learned_reliability",
    )


RANK_FEATURES = ["participation_weight", "category_weight", "source_reliability", "recency", "own_topic_percentile"]


def feedback_ranker(ranked: DataFrame, events: DataFrame, seed: int = 2022, holdout: float = 0.2):
    """Logistic regression of engagement (open/save/share vs dismiss only) on
    the score's ingredients; every kept pair is re-ranked by its predicted
    engagement. Returns (ranking, metrics with held-out AUC)."""
    outcome = events.groupBy("client_id", "article_id").agg(
        F.max(F.col("action").isin(*config.ENGAGED_ACTIONS).cast("double")).alias("label")
    )
    feats = ranked.select(
        "client_id", "article_id", "rank",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RANK_FEATURES],
    )
    data = feats.join(outcome, ["client_id", "article_id"]).withColumn(
        "_u", seeded_fraction(seed, F.col("client_id"), F.col("article_id"))
    )
    assembler = VectorAssembler(inputCols=RANK_FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label", featuresCol="features")
    model = Pipeline(stages=[assembler, lr]).fit(data.where(F.col("_u") >= holdout))
    held = model.transform(data.where(F.col("_u") < holdout))
    auc = None
    if held.select("label").distinct().count() > 1:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held)
    scored = model.transform(feats).select(
        "client_id",
        "article_id",
        F.col("rank").alias("rule_rank"),
        vector_to_array("probability")[1].alias("learned_score"),
    )
    ranked_out = row_number_within(
        scored, ["client_id"], [F.col("learned_score").desc(), F.col("article_id").asc()], "learned_rank"
    )
    metrics = ranked.sparkSession.createDataFrame(
        [(auc, data.count())], "heldout_auc double, labelled_pairs long"
    )
    return ranked_out.select("client_id", "article_id", "learned_score", "learned_rank", "rule_rank"), metrics


ACTION_WEIGHTS = {"open": 1.0, "save": 2.0, "share": 3.0, "dismiss": -1.0}


def affinity_factors(events: DataFrame, links: DataFrame, rank: int = 8, top: int = 10, seed: int = 2022):
    """Implicit-feedback ALS over client-article interactions. Returns
    (suggestions: the ``top`` unlinked articles per client by predicted
    affinity, client factors, article factors)."""
    weight = F.create_map(*[x for k, v in ACTION_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    strength = events.groupBy("client_id", "article_id").agg(
        F.greatest(F.sum(F.try_element_at(weight, F.col("action"))), F.lit(0.0)).alias("strength")
    )
    # ALS needs integer ids: number the distinct ids without a global window.
    clients = row_number_within(strength.select("client_id").distinct(), [], [F.col("client_id").asc()], "_c")
    articles = row_number_within(strength.select("article_id").distinct(), [], [F.col("article_id").asc()], "_a")
    clients = clients.withColumn("_c", F.col("_c").cast("int"))
    articles = articles.withColumn("_a", F.col("_a").cast("int"))
    data = strength.join(clients, "client_id").join(articles, "article_id")
    als = ALS(rank=rank, implicitPrefs=True, userCol="_c", itemCol="_a", ratingCol="strength",
              coldStartStrategy="drop", seed=seed, nonnegative=True)
    model = als.fit(data)
    client_factors = model.userFactors.withColumnRenamed("id", "_c").join(clients, "_c").select("client_id", "features")
    article_factors = model.itemFactors.withColumnRenamed("id", "_a").join(articles, "_a").select("article_id", "features")
    client_factors, article_factors = write_scratch(client_factors, "client_factors"), write_scratch(article_factors, "article_factors")
    return best_unlinked(client_factors, article_factors, links, top), client_factors, article_factors


def topic_clusters(topic_indexes: DataFrame, settings: config.Settings = config.DEFAULT, k: int = 8, seed: int = 2022):
    """K-means over each article's topic-index shares; returns article, cluster
    and the cluster's leading topic. Articles without a hit have no share of any
    topic and are clustered too; a cluster of them leads to ``Ninguna``."""
    cols = [f"{t.key}_index" for t in settings.topics]
    total = F.greatest(sum((F.col(c) for c in cols[1:]), F.col(cols[0])), F.lit(1))
    shares = topic_indexes.select("article_id", *[(F.col(c) / total).alias(f"_s{i}") for i, c in enumerate(cols)])
    shares = write_scratch(shares, "shares")  # read to fit and to assign; counting topics is the costly part
    assembler = VectorAssembler(inputCols=[f"_s{i}" for i in range(len(cols))], outputCol="features")
    model = Pipeline(stages=[assembler, KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]).fit(shares)
    centers = model.stages[-1].clusterCenters()
    lead = {i: settings.topics[int(c.argmax())].key if c.max() > 0 else config.NO_TOPIC for i, c in enumerate(centers)}
    lead_map = F.create_map(*[x for i, key in lead.items() for x in (F.lit(i), F.lit(key))])
    out = model.transform(shares)
    return out.select("article_id", "cluster", F.element_at(lead_map, F.col("cluster")).alias("cluster_topic"))
