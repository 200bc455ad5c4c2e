"""Quality classifier trained by two views that teach each other.

One classifier sees only the text (which words and signs occur, how varied the words are, how many capitals), the other only
what is known about the page (source, language, length).  Both start from the
labelled documents.  In each round, each labels the unlabelled documents it is
sure of, and the other learns from these as well.  At the end, labelled documents
that neither has seen calibrate the two scores into one probability, with which
every document is scored.

Training reads at most ``train_rows`` labelled and as many unlabelled documents,
chosen by a hash of their id; scoring covers all documents.

Null and empty texts have no words and are scored by what is known about the
page.  Unknown or null sources and languages count as their own group.  Labels
without a document, documents without a label, and rows with a null label do not
train.  Without labels of both kinds every document is accepted with score 1.
Repeated rows are scored alike.  Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.sources.tables import run_folder, write_and_reload

TRAIN_ROWS = 10_000
WORD_FEATURES = 1 << 14
ROUNDS = 2
TEXT_PENALTY = 0.003
TEXT_STEPS = 12
SURE = 0.95
ACCEPT = 0.5
TEXT, PAGE = "text", "page"


@dataclass
class QualityModel:
    """The features and classifiers of both views, and the calibration that joins their scores."""

    features: PipelineModel
    views: dict[str, Model]
    joint: Model

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability that the document is good."""
        return _chance(self.joint, _margins(self.views, _featured(self.features, docs)), "joint").select("doc_id", F.col("joint").alias("score"))


def _known(docs: DataFrame) -> DataFrame:
    """The columns that the views read, without nulls."""
    text = F.coalesce("text", F.lit(""))
    share = lambda part, whole: (part / F.greatest(whole, F.lit(1))).cast("double")
    left_without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    return docs.select(
        "doc_id", F.split(F.lower(text), r"\s+|\b").alias("signs"), F.log1p(F.length(text)).alias("length"),
        share(left_without(r"\P{Lu}+"), F.length(text)).alias("capitals"),
        share(left_without(r"[\p{L}\s]+"), F.length(text)).alias("other_signs"),
        F.coalesce(F.col("source").cast("string"), F.lit("-")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("-")).alias("lang")).withColumn(
            "variety", share(F.size(F.array_distinct("signs")), F.size("signs")))


def _features() -> Pipeline:
    names = ["source", "lang"]
    return Pipeline(stages=[
        HashingTF(inputCol="signs", outputCol="words", numFeatures=WORD_FEATURES, binary=True),
        VectorAssembler(inputCols=["words", "variety", "capitals", "other_signs"], outputCol=TEXT),
        StringIndexer(inputCols=names, outputCols=[f"{n}_index" for n in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{n}_index" for n in names], outputCols=[f"{n}_group" for n in names], handleInvalid="keep"),
        VectorAssembler(inputCols=["length", *(f"{n}_group" for n in names)], outputCol=PAGE)])


def _featured(features: PipelineModel, docs: DataFrame) -> DataFrame:
    """``docs`` with what each view sees of them.

    The assembled columns come with a name for each of the many words, half a megabyte that every plan, task and
    stored file would carry.  Nothing reads these names, so they go.
    """
    return features.transform(_known(docs)).withMetadata(TEXT, {}).withMetadata(PAGE, {})


def _columns(name: str) -> dict[str, str]:
    return {"featuresCol": name, "labelCol": "good", "probabilityCol": f"{name}_p", "rawPredictionCol": f"{name}_raw", "predictionCol": f"{name}_is"}


def _fit(rows: DataFrame, view: str) -> Model:
    """Sparse logistic regression for texts, as few of the many words matter; group frequencies for pages."""
    if view == PAGE:
        return NaiveBayes(**_columns(view)).fit(rows)
    return LogisticRegression(**_columns(view), regParam=TEXT_PENALTY, elasticNetParam=1.0, maxIter=TEXT_STEPS).fit(rows)


def _chance(model: Model, rows: DataFrame, column: str) -> DataFrame:
    return model.transform(rows).withColumn(column, vector_to_array(F.col(f"{model.getFeaturesCol()}_p"))[1])


def _margins(views: dict[str, Model], rows: DataFrame) -> DataFrame:
    """The views' log odds as a vector, the input of the calibration."""
    for name, model in views.items():
        raw = vector_to_array(F.col(f"{name}_raw"))
        rows = model.transform(rows).withColumn(f"{name}_odds", raw[1] - raw[0])
    return VectorAssembler(inputCols=[f"{n}_odds" for n in views], outputCol="odds").transform(rows)


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit the model; ``labels`` has ``doc_id`` and ``good`` (0 or 1).  None without labels of both kinds."""
    folder = run_folder(docs.sparkSession, "quality")
    order = F.xxhash64("doc_id")
    docs = docs.select("doc_id", "text", "source", "lang")
    marked = labels.where("good is not null and doc_id is not null").groupBy("doc_id").agg(F.min("good").cast("double").alias("good"))
    chosen = marked.orderBy(order).limit(train_rows)
    pool = docs.select("doc_id").where("doc_id is not null").join(marked, "doc_id", "left_anti").orderBy(order).limit(train_rows)
    chosen = write_and_reload(chosen.unionByName(pool.withColumn("good", F.lit(None).cast("double"))), f"{folder}/chosen")
    sample = write_and_reload(docs.join(F.broadcast(chosen), "doc_id"), f"{folder}/sample")  # at most 2 * train_rows ids
    if sample.agg(F.count_distinct("good")).first()[0] < 2:
        return None
    features = _features().fit(_known(sample))
    rows = write_and_reload(_featured(features, sample).join(F.broadcast(chosen), "doc_id")
                            .select("doc_id", TEXT, PAGE, "good", (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)) == 0).alias("held")), f"{folder}/rows")
    seen, unlabelled = rows.where("good is not null and not held"), rows.where("good is null")
    if seen.agg(F.count_distinct("good")).first()[0] < 2:
        seen = rows.where("good is not null")
    views = {name: _fit(seen, name) for name in (TEXT, PAGE)}
    for number in range(rounds):
        guessed = _chance(views[PAGE], _chance(views[TEXT], unlabelled, "text_sure"), "page_sure")
        guessed = write_and_reload(guessed.select(TEXT, PAGE, "text_sure", "page_sure"), f"{folder}/round_{number}")

        def taught_by(other: str) -> DataFrame:
            sure = F.col(f"{other}_sure")
            return seen.select(TEXT, PAGE, "good").unionByName(
                guessed.where((sure >= SURE) | (sure <= 1 - SURE)).select(TEXT, PAGE, F.round(sure).alias("good")))

        views = {TEXT: _fit(taught_by(PAGE), TEXT), PAGE: _fit(taught_by(TEXT), PAGE)}
    held = rows.where("good is not null and held")
    if held.agg(F.count_distinct("good")).first()[0] < 2:
        held = rows.where("good is not null")
    joint = LogisticRegression(**_columns("odds"), regParam=0.001, maxIter=10)
    return QualityModel(features, views, joint.fit(_margins(views, held)))


def judge_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and ``accepted``."""
    model = train(docs, labels, train_rows)
    scored = model.score(docs) if model else docs.select("doc_id", F.lit(1.0).alias("score"))
    return scored.withColumn("accepted", F.col("score") >= accept)
