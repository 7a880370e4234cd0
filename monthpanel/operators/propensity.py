"""Purchase propensity: how likely a client takes each product in a month, from activity before that month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_index
from monthpanel.session import fresh_output
from monthpanel.sources.schemas import TARGET_COLS

SPANS = {"last": 1, "quarter": 3, "year": 12}


def monthly_activity(labels: DataFrame, transactions: DataFrame, visits: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Per client and month index ``em``: purchases, labelled months, transactions, money moved, visits and dialogs.

    ``transactions`` carry ``normal_amount``.  Every source is added up before
    it is shuffled, so a busy client is one row per task and month.
    """
    one = F.lit(1)
    sources = [
        (labels.withColumn("em", month_index(F.col("mon"))), {**{c: F.sum(c) for c in TARGET_COLS}, "labelled": F.count(one)}),
        (transactions.withColumn("em", month_index(F.col("event_time"))),
         {"transactions": F.count(one), "money": F.sum(F.abs("normal_amount"))}),
        (visits.withColumn("em", month_index(F.col("event_time"))), {"visits": F.count(one)}),
        (dialogs.withColumn("em", month_index(F.col("event_time"))), {"dialogs": F.count(one)}),
    ]
    stacked = None
    for df, measures in sources:
        part = df.groupBy("client_id", "em").agg(*[agg.cast("double").alias(name) for name, agg in measures.items()])
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    names = [c for c in stacked.columns if c not in ("client_id", "em")]
    return stacked.groupBy("client_id", "em").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in names])


def activity_features(keys: DataFrame, activity: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add to each (client_id, report_next_end) its activity of the last month, quarter and year before that month.

    Returns the table and the names of its feature columns, all on a log scale.
    Clients without activity have zeros.
    """
    measures = [c for c in activity.columns if c not in ("client_id", "em")]
    longest = max(SPANS.values())
    ahead = activity.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(longest)))).withColumn("m", F.col("em") + F.col("lag"))
    sums = [F.log1p(F.sum(F.when(F.col("lag") <= span, F.col(c)).otherwise(0.0))).alias(f"{c}_{name}")
            for c in measures for name, span in SPANS.items()]
    wanted = keys.withColumn("m", month_index(F.col("report_next_end")))
    features = (ahead.join(wanted.select("client_id", "m").distinct(), ["client_id", "m"], "left_semi")
                .groupBy("client_id", "m").agg(*sums))
    names = [c for c in features.columns if c not in ("client_id", "m")]
    return wanted.join(features, ["client_id", "m"], "left").fillna(0.0, subset=names).drop("m"), names


def saved_model(rows: DataFrame, model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The model written to the work folder and read back.

    A model fresh from its fit holds a summary and, through it, the session.
    Tasks that score with it would have to carry the session along, which fails
    once any query of the session has observed its rows.
    """
    path = fresh_output(rows.sparkSession, "propensity_model")
    model.write().save(path)
    return LogisticRegressionModel.load(path)


def fit_and_score(rows: DataFrame, features: list[str], fitted: str = "train", penalty: float = 1e-4) -> DataFrame:
    """Add ``score_<target>`` for every target: its probability by a logistic regression on the ``fitted`` rows.

    ``rows`` hold a ``type`` and the outcomes (null where unknown).  The
    intercept is free of the penalty, so the mean score of the fitted rows is
    their share of buyers.  A product that all or none of them took is scored
    with that share.
    """
    packed = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    train = packed.where(F.col("type") == fitted)
    shares = train.agg(*[F.avg(c).alias(c) for c in TARGET_COLS]).first()
    for c in TARGET_COLS:
        share = shares[c]
        if share is None or share in (0.0, 1.0):
            packed = packed.withColumn(f"score_{c}", F.lit(float(share or 0.0)))
            continue
        model = LogisticRegression(featuresCol="_features", labelCol=c, probabilityCol="_p", rawPredictionCol="_raw",
                                   predictionCol="_class", regParam=penalty, maxIter=200, tol=1e-9).fit(train.select("_features", c))
        packed = (saved_model(rows, model).transform(packed).withColumn(f"score_{c}", vector_to_array("_p")[1]).drop("_p", "_raw", "_class"))
    return packed.drop("_features")


def ranking_quality(scored: DataFrame, types: tuple[str, ...] = ("val", "test")) -> DataFrame:
    """Area under the ROC curve per row type and product; null where no or all rows with a known outcome took it."""
    out = []
    for kind in types:
        known = scored.where((F.col("type") == kind) & F.col(TARGET_COLS[0]).isNotNull())
        counts = known.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in TARGET_COLS]).first()
        for c in TARGET_COLS:
            positives, auc = counts[c] or 0, None
            if 0 < positives < counts["n"]:
                auc = BinaryClassificationEvaluator(rawPredictionCol=f"score_{c}", labelCol=c).evaluate(
                    known.withColumn(c, F.col(c).cast("double")))
            out.append((kind, c, counts["n"], int(positives), auc))
    return scored.sparkSession.createDataFrame(out, "type string, product string, rows long, buyers long, auc double")
