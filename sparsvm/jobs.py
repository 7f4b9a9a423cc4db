"""Named jobs over a data folder holding the input tables.

Every job takes (spark, data_dir), reads the tables it needs with fixed schemas and
returns its result as a DataFrame. Jobs that publish tables write them to a new
folder under the session's shared folder (spark.checkpoint.dir) and return what
they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.functions import vectors as V
from sparsvm.operators import corpus as C
from sparsvm.operators import model
from sparsvm.operators import stats
from sparsvm.operators import vectors as VO
from sparsvm.operators import losses as L
from sparsvm.plans import arriving_shards, evaluation, experiments, mislabelled, profiling, saved_models, shard_summaries
from sparsvm.plans import thresholds, tuning
from sparsvm.plans.joint_training import BIAS, JointRun, large_model_margins, train_jointly
from sparsvm.plans import runs as runs_plan
from sparsvm.plans import snapshots as snapshots_plan
from sparsvm.sources import run_logs as RL
from sparsvm.session import cut_lineage, path_exists, work_dir
from sparsvm.sources import topics as T
from sparsvm.sources import vectors as S
from sparsvm.sources.tables import read_table
from sparsvm.sources.text_features import text_entries
from sparsvm.streaming.losses import LossStreamJob
from sparsvm.streaming.vectors import CoordinateStatsStream, ScoringStream


# ---------------------------------------------------------------- inputs

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "vector_lines")


def _examples(spark, data_dir):
    return S.vector_examples(_lines(spark, data_dir))


def _stored_examples(spark, data_dir, out):
    """The examples, parsed once for jobs that read them several times."""
    return cut_lineage(_examples(spark, data_dir), f"{out}/examples")


def _topics(spark, data_dir):
    return T.topic_rows(read_table(spark, data_dir, "topic_lines"))


def _corpus(spark, data_dir, topic=config.TOPIC):
    return C.labelled_corpus(_examples(spark, data_dir), _topics(spark, data_dir), topic)


def _weights(spark, data_dir, snapshot_id=None):
    snaps = model.select_snapshot(read_table(spark, data_dir, "weight_snapshots"), snapshot_id)
    return model.snapshot_weights(snaps)


# ---------------------------------------------------------------- sources

def scan_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every vector line; invalid lines get valid = false and null fields."""
    return S.scan_sparse_vectors(_lines(spark, data_dir))


def ingest_vector_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the examples table and the quarantine; return the examples."""
    out = work_dir(spark, "ingest-vectors")
    examples, _ = S.ingest_vector_shards(_lines(spark, data_dir), out)
    return examples


def scan_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scan_topic_assignments(read_table(spark, data_dir, "topic_lines"))


def ingest_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "ingest-topics")
    topics, _ = T.ingest_topic_assignments(read_table(spark, data_dir, "topic_lines"), out)
    return topics


def add_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.add_bias(scan_sparse_vectors(spark, data_dir).where("valid"))


def topic_labels(spark: SparkSession, data_dir: str, topic: str = config.TOPIC) -> DataFrame:
    return C.topic_labels(_topics(spark, data_dir), topic)


def attach_labels(spark: SparkSession, data_dir: str, topic: str = config.TOPIC) -> DataFrame:
    labels = C.topic_labels(_topics(spark, data_dir), topic)
    return C.attach_labels(_examples(spark, data_dir), labels).select("line_id", "doc_id", "label")


def load_labelled_corpus(spark: SparkSession, data_dir: str, topic: str = config.TOPIC) -> DataFrame:
    """Write the labelled train and test example tables; return both as one table."""
    out = work_dir(spark, "labelled-corpus")
    corpus = _corpus(spark, data_dir, topic)
    corpus.write.mode("overwrite").partitionBy("part").parquet(out)
    return spark.read.parquet(out).select("line_id", "doc_id", "shard", "part", "features", "label")


def train_validation_split(spark: SparkSession, data_dir: str, share: float = config.VALIDATION_SHARE) -> DataFrame:
    train = _corpus(spark, data_dir).where("part = 'train'")
    return C.train_validation_split(train, share).select("line_id", "split")


def minibatch_sample(spark: SparkSession, data_dir: str, n_workers: int = config.N_WORKERS,
                     subset_size: int = config.SUBSET_SIZE, epochs=(1, 2, 3)) -> DataFrame:
    train = _corpus(spark, data_dir).where("part = 'train'")
    n = train.count()
    fraction = config.batch_fraction(n_workers * subset_size, n)
    return C.minibatch_sample(train, fraction, list(epochs))


# ---------------------------------------------------------------- statistics

def coordinate_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.coordinate_sum_count(_examples(spark, data_dir))


def merge_coordinate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial statistics per shard, then merged by index."""
    partial = stats.coordinate_sum_count(_examples(spark, data_dir), "shard")
    return stats.merge_coordinate_stats(partial)


def coordinate_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.coordinate_mean(stats.coordinate_sum_count(_examples(spark, data_dir)))


def feature_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.feature_document_frequency(_examples(spark, data_dir))


def top_k_features_by_frequency(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return stats.top_k_features(_examples(spark, data_dir), k)


def approx_nnz_quantiles(spark: SparkSession, data_dir: str, qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    sizes = _examples(spark, data_dir).select("shard", F.size("features").alias("size"))
    agg = sizes.groupBy("shard").agg(F.percentile_approx("size", list(qs), 10000).alias("v"))
    return agg.select("shard", F.posexplode("v").alias("i", "value")).select(
        "shard", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"))


def approx_distinct_features_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = _examples(spark, data_dir).select("shard", F.explode(F.map_keys("features")).alias("idx")).where("idx != 0")
    return idx.groupBy("shard").agg(F.approx_count_distinct("idx", 0.01).alias("distinct_features"))


# ---------------------------------------------------------------- load checks

def corpus_shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.corpus_shard_profile(S.parse_vector_lines(_lines(spark, data_dir)))


def corpus_profile_from_shard_summaries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Profile the corpus from saved summaries of its shards.

    folder is where the summaries are kept, a new one by default; when it is given, only
    shards that it has no summary of are read.
    """
    out = work_dir(spark, "shard-summaries")
    folder = folder or f"{out}/summaries"
    shard_summaries.add_shards(spark, _lines(spark, data_dir), folder, f"{out}/keys")
    return shard_summaries.profile(spark.read.schema(shard_summaries.SCHEMA).parquet(folder))


def duplicate_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_document_ids(_examples(spark, data_dir))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.train_test_overlap(_examples(spark, data_dir))


def unlabelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unlabelled_documents(_examples(spark, data_dir), _topics(spark, data_dir))


def orphan_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.orphan_topic_assignments(_topics(spark, data_dir), _examples(spark, data_dir))


def topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.topic_prevalence(_topics(spark, data_dir), _examples(spark, data_dir))


# ---------------------------------------------------------------- vector algebra

def vector_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return VO.vector_size(_examples(spark, data_dir))


def vector_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return VO.vector_indexes(_examples(spark, data_dir))


def vector_add_scalar(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    return VO.map_values(_examples(spark, data_dir), V.add_scalar, c)


def vector_subtract_scalar(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    return VO.map_values(_examples(spark, data_dir), V.subtract_scalar, c)


def vector_scale(spark: SparkSession, data_dir: str, c: float = 2.0) -> DataFrame:
    return VO.map_values(_examples(spark, data_dir), V.scale, c)


def vector_divide_scalar(spark: SparkSession, data_dir: str, c: float = 4.0) -> DataFrame:
    return VO.map_values(_examples(spark, data_dir), V.divide_scalar, c)


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return VO.pairwise(_examples(spark, data_dir), V.add)


def vector_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    return VO.pairwise(_examples(spark, data_dir), V.subtract)


def vector_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    return VO.pairwise(_examples(spark, data_dir), V.divide)


def vector_dot(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    scored = evaluation.score_examples(_examples(spark, data_dir), _weights(spark, data_dir, snapshot_id))
    return scored.select("line_id", F.col("margin").alias("dot"))


def vector_add_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    means = stats.coordinate_mean(stats.coordinate_sum_count(_examples(spark, data_dir)))
    return VO.add_dense(read_table(spark, data_dir, "weight_snapshots"), means)


# ---------------------------------------------------------------- scoring one snapshot

def svm_predict(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return evaluation.score_examples(_examples(spark, data_dir), _weights(spark, data_dir, snapshot_id)).select(
        "line_id", "margin", "prediction")


def score_shards_with_snapshot(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Write the predictions table; the job fails before writing when an index is out of range."""
    out = work_dir(spark, "predictions")
    scored = evaluation.score_examples(_examples(spark, data_dir), _weights(spark, data_dir, snapshot_id))
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def regularizer_gradient(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                         lam: float = config.LAMBDA) -> DataFrame:
    terms = model.example_terms(model.entries(_examples(spark, data_dir)), _weights(spark, data_dir, snapshot_id))
    return terms.select("line_id", model.regularizer_gradient(terms, lam).alias("r"))


def example_gradients(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                      topic: str = config.TOPIC, lam: float = config.LAMBDA) -> DataFrame:
    train = _corpus(spark, data_dir, topic).where("part = 'train'")
    ents = model.entries(train, keep=("label",))
    return model.example_gradients(ents, _weights(spark, data_dir, snapshot_id), lam)


def sgd_step(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, topic: str = config.TOPIC,
             eta: float = 0.3, lam: float = config.LAMBDA) -> DataFrame:
    train = _corpus(spark, data_dir, topic).where("part = 'train'")
    weights = _weights(spark, data_dir, snapshot_id).select("idx", "weight")
    return model.sgd_step(model.entries(train, keep=("label",)), weights, eta, lam)


def _labelled_terms(spark, data_dir, snapshot_id, topic, lam=config.LAMBDA):
    labels = C.topic_labels(_topics(spark, data_dir), topic)
    return evaluation.labelled_terms(_examples(spark, data_dir), labels, _weights(spark, data_dir, snapshot_id), lam)


def _evaluate(spark, data_dir, snapshot_id, topic, lam):
    return evaluation.evaluate_by_shard(_labelled_terms(spark, data_dir, snapshot_id, topic, lam))


def hinge_loss(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, topic: str = config.TOPIC) -> DataFrame:
    return _evaluate(spark, data_dir, snapshot_id, topic, config.LAMBDA).select("shard", "hinge")


def regularizer_loss(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, topic: str = config.TOPIC,
                     lam: float = config.LAMBDA) -> DataFrame:
    return _evaluate(spark, data_dir, snapshot_id, topic, lam).select("shard", "penalty")


def mean_objective(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, topic: str = config.TOPIC,
                   lam: float = config.LAMBDA) -> DataFrame:
    return _evaluate(spark, data_dir, snapshot_id, topic, lam).select("shard", "n", "hinge", "penalty", "loss")


def accuracy(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, topic: str = config.TOPIC) -> DataFrame:
    return _evaluate(spark, data_dir, snapshot_id, topic, config.LAMBDA).select("shard", "n", "correct", "accuracy")


def evaluate_snapshot(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, topic: str = config.TOPIC,
                      lam: float = config.LAMBDA) -> DataFrame:
    return _evaluate(spark, data_dir, snapshot_id, topic, lam).select(
        "shard", "n", "hinge", "penalty", "loss", "accuracy")


def confusion_matrix_by_split(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                              topic: str = config.TOPIC) -> DataFrame:
    return evaluation.confusion_matrix(_labelled_terms(spark, data_dir, snapshot_id, topic))


def margin_histogram(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, topic: str = config.TOPIC,
                     width: float = 0.5) -> DataFrame:
    return evaluation.margin_histogram(_labelled_terms(spark, data_dir, snapshot_id, topic), width)


def roc_auc_by_split(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                     topic: str = config.TOPIC) -> DataFrame:
    return evaluation.roc_auc(_labelled_terms(spark, data_dir, snapshot_id, topic), work_dir(spark, "score-counts"))


def explain_misclassified_stories(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                                  topic: str = config.TOPIC, k: int = 10) -> DataFrame:
    """The k features that pushed each wrongly classified story furthest to the wrong side."""
    snapshot = model.select_snapshot(read_table(spark, data_dir, "weight_snapshots"), snapshot_id)
    labels = C.topic_labels(_topics(spark, data_dir), topic)
    return evaluation.explain_misclassified(_examples(spark, data_dir), labels, snapshot, k)


def approx_margin_quantiles(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return evaluation.margin_quantiles(_examples(spark, data_dir), _weights(spark, data_dir, snapshot_id))


# ---------------------------------------------------------------- training

def svm_train(spark: SparkSession, data_dir: str, topic: str = config.TOPIC, eta: float = 0.9,
              lam: float = config.LAMBDA, max_epochs: int = 60) -> DataFrame:
    """Full-batch training from zero weights, validated on shard test_pt0.

    Writes the final weights and the loss history; returns (epoch, val_loss).
    """
    out = work_dir(spark, "svm-train")
    result = experiments.full_batch_runs(_examples(spark, data_dir), _topics(spark, data_dir), [topic], out,
                                         eta=eta, lam=lam, max_epochs=max_epochs)
    return experiments.svm_train_history(result, spark, topic)


def one_vs_rest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full-batch SVM per top-level topic code, all trained together."""
    out = work_dir(spark, "one-vs-rest")
    return experiments.one_vs_rest(_examples(spark, data_dir), _topics(spark, data_dir), out)


def train_topic_classifier(spark: SparkSession, data_dir: str, topic: str = config.TOPIC,
                           n_workers: int = config.N_WORKERS, subset_size: int = config.SUBSET_SIZE,
                           max_epochs: int = config.MAX_EPOCHS) -> DataFrame:
    """Whole run: split, mini-batch SGD with early stopping, scores, run log.

    Returns one row per split (train, validation, test): n, accuracy, loss, epochs_run.
    """
    out = work_dir(spark, "train")
    cfg = [{"run_id": "run", "log_id": 0, "topic": topic, "n_workers": n_workers, "subset_size": subset_size,
            "max_epochs": max_epochs}]
    params, evals, result, _ = experiments.sgd_sweep(_examples(spark, data_dir), _topics(spark, data_dir), cfg, out)
    experiments.write_run_log_files(spark, result, cfg, evals, f"{out}/logs")
    epochs = result.epochs_run["run"]
    splits = spark.createDataFrame([("train",), ("validation",), ("test",)], "split string")
    return splits.join(evals, "split", "left").select(
        "split", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "accuracy", "loss",
        F.lit(epochs).cast("int").alias("epochs_run"))


def train_topic_classifier_timing(spark: SparkSession, data_dir: str, topic: str = config.TOPIC, n_workers: int = 10,
                                  subset_size: int = 50, target: float = 0.25,
                                  max_epochs: int = config.MAX_EPOCHS) -> DataFrame:
    """Time a whole training run until its validation loss first reaches target.

    The clock starts before any input is read. Returns one row: the settings, the epoch
    and the seconds at which the target was reached (null if never), epochs_run, and all
    losses with the seconds until each was known.
    """
    start = datetime.now(timezone.utc)
    cfg = [{"run_id": "run", "topic": topic, "n_workers": n_workers, "subset_size": subset_size, "max_epochs": max_epochs}]
    result = experiments.sgd_sweep(_examples(spark, data_dir), _topics(spark, data_dir), cfg, work_dir(spark, "timing"))[2]
    losses = [(h["epoch"], (h["time"] - start).total_seconds(), h["loss_val"]) for h in result.history]
    epoch, elapsed, _ = next((x for x in losses if x[2] is not None and x[2] <= target), (None, None, None))
    return spark.createDataFrame(
        [(n_workers, subset_size, epoch, elapsed, result.epochs_run["run"], losses)],
        "n_workers int, subset_size int, epoch int, elapsed_s double, epochs_run int, "
        "losses array<struct<epoch:int,elapsed_s:double,val_loss:double>>")


def find_mislabelled_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories whose topic codes contradict models that were not trained on them."""
    return mislabelled.find_mislabelled(_examples(spark, data_dir), _topics(spark, data_dir), work_dir(spark, "mislabelled"))


def sweep_settings(spark: SparkSession, data_dir: str, n_train: int = config.TRAIN_SIZE) -> DataFrame:
    return experiments.sweep_settings(read_table(spark, data_dir, "sweep_grid"), n_train)


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one run per sweep_grid row (repeats included) on the same labelled corpus."""
    out = work_dir(spark, "sweep")
    grid = read_table(spark, data_dir, "sweep_grid").collect()
    cfg = [{"run_id": str(g["config_id"]), "log_id": g["config_id"], "topic": g["topic"],
            "n_workers": g["n_workers"], "subset_size": g["subset_size"], "max_epochs": g["max_epochs"],
            "learning_rate": g["learning_rate"], "lambda": g["lambda"], "validation_share": g["validation_share"]}
           for g in grid]
    params, evals, result, n_train = experiments.sgd_sweep(_examples(spark, data_dir), _topics(spark, data_dir), cfg, out)
    experiments.write_run_log_files(spark, result, cfg, evals, f"{out}/logs")
    rows = []
    for c, p in zip(cfg, params):
        last = [h["loss_val"] for h in result.history if h["run_id"] == p.run_id]
        rows.append((int(c["run_id"]), c["n_workers"], c["subset_size"], float(p.fraction), float(p.eta),
                     result.epochs_run.get(p.run_id), last[-1] if last else None))
    summary = spark.createDataFrame(rows, "config_id bigint, n_workers int, subset_size int, batch_fraction double, "
                                          "learning_rate double, epochs_run int, val_loss double")
    acc = evals.groupBy(F.col("run_id").cast("bigint").alias("config_id")).pivot("split", ["train", "validation"]).agg(
        F.first("accuracy"))
    return summary.join(acc, "config_id", "left").select(
        "config_id", "n_workers", "subset_size", "batch_fraction", "learning_rate", "epochs_run", "val_loss",
        F.col("train").alias("accuracy_train"), F.col("validation").alias("accuracy_val"))


def tag_stories_with_saved_models(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Train and save one classifier per top-level topic, then tag every story with the saved models.

    folder is where the models are kept, a new one by default; when it is given and holds
    models already, they are used as they are. Writes and returns the predictions: line_id,
    doc_id, topic, margin, prediction.
    """
    out = work_dir(spark, "topic-tags")
    examples = _stored_examples(spark, data_dir, out)
    if folder is None or not path_exists(spark, folder):
        folder = folder or f"{out}/models"
        topics = _topics(spark, data_dir)
        result = experiments.full_batch_runs(examples, topics, experiments.top_level_codes(topics), out)
        saved_models.save_models(result.final_weights(spark), folder)
    return cut_lineage(saved_models.tag_examples(spark, examples, folder), f"{out}/predictions")


def tune_training_settings(spark: SparkSession, data_dir: str, topic: str = config.TOPIC) -> DataFrame:
    """Choose step size and regularization by cross-validation, then train the final model with them.

    The candidates are the distinct pairs that sweep_settings derives. Writes the final
    model's weights; returns one row per candidate.
    """
    out = work_dir(spark, "tuning")
    pairs = sweep_settings(spark, data_dir).groupBy("learning_rate", "lambda").agg(F.min("config_id").alias("config_id"))
    candidates = [(r["config_id"], r["learning_rate"], r["lambda"]) for r in pairs.orderBy("config_id").collect()]
    train = _corpus(spark, data_dir, topic).where("part = 'train'")
    compared = tuning.cross_validate(train, candidates, f"{out}/folds")
    for best in compared.where("chosen").collect():
        experiments.full_batch_runs(_examples(spark, data_dir), _topics(spark, data_dir), [topic], f"{out}/final",
                                    eta=best["learning_rate"], lam=best["lambda"])
    return compared


def tune_topic_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find for every top-level topic the margin from which to tag a story.

    Trains the models of one_vs_rest_training, chooses thresholds on shard test_pt0 and
    saves both together. Returns one row per topic: the threshold, its F1 there, and counts
    and F1 on the remaining test shards, also for tagging at margins above 0.
    """
    out = work_dir(spark, "thresholds")
    return thresholds.tune_thresholds(_stored_examples(spark, data_dir, out), _topics(spark, data_dir), out)


def learn_from_arriving_shards(spark: SparkSession, data_dir: str, topic: str = config.TOPIC, folder: str | None = None) -> DataFrame:
    """Test a model on each new shard, then train it further on that shard alone.

    folder is where the model is kept, a new one by default; a later call with the same
    folder goes on from its last weights and reads only new shards.
    """
    out = work_dir(spark, "arriving-shards")
    labels = cut_lineage(C.topic_labels(_topics(spark, data_dir), topic), f"{out}/labels")
    return arriving_shards.learn_new_shards(_lines(spark, data_dir), labels, folder or f"{out}/model")


def train_on_raw_documents(spark: SparkSession, data_dir: str, language: str = "en") -> DataFrame:
    """Train on raw text, with a weight for every word and word pair, whether a document is in `language`.

    The model grows with the corpus and is never broadcast. Documents whose doc_id ends in
    9 validate it; those without lang are only tagged. Writes the weights with the word or
    pair that each belongs to, and the validation losses; returns every document's doc_id,
    part, label, margin and prediction.
    """
    out = work_dir(spark, "raw-documents")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    part = F.when(F.col("lang").isNotNull(), F.when(F.pmod("doc_id", F.lit(10)) == 9, "validation").otherwise("train"))
    rows = docs.select("doc_id", part.alias("part"), (F.col("lang") == language).alias("label"))
    entries, features = text_entries(docs.select(F.col("doc_id").alias("line_id"), "text"), out)
    labelled = rows.where(F.col("part").isNotNull()).select(
        F.col("doc_id").alias("line_id"), "label", F.when(F.col("part") == "validation", 0).otherwise(1).alias("fold"))
    run = JointRun("raw", eta=0.9)
    result = train_jointly(labelled, entries, [run], out)
    weights, bias = spark.read.parquet(result.weights_path), result.bias[run.run_id]
    weights.join(features, "idx", "left").select("feature", "weight").write.parquet(f"{out}/model")
    losses = list(enumerate(result.losses[run.run_id], 1))
    spark.createDataFrame(losses, "epoch int, val_loss double").write.parquet(f"{out}/history")
    margins = large_model_margins(entries, weights.where(F.col("idx") != BIAS), bias, f"{out}/scoring")
    scored = rows.join(margins.withColumnRenamed("line_id", "doc_id"), "doc_id", "left")
    scored = scored.withColumn("margin", F.coalesce("margin", F.lit(bias)))
    return scored.select("doc_id", "part", "label", "margin", model.prediction(F.col("margin")).alias("prediction"))


# ---------------------------------------------------------------- run logs

def _runs(spark, data_dir):
    return RL.scan_run_logs(read_table(spark, data_dir, "run_logs"))


def scan_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the runs table and the quarantine of unreadable bodies; return the runs."""
    out = work_dir(spark, "runs")
    parsed = RL.parse_run_logs(read_table(spark, data_dir, "run_logs")).persist()
    try:
        readable = parsed.where("readable")
        runs = readable.join(RL.first_copies(readable), "log_id", "left_semi").select(*RL.RUN_COLUMNS)
        runs.write.mode("overwrite").parquet(f"{out}/runs")
        parsed.where(~F.col("readable")).select("log_id", "file_path").write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/runs")


def run_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation report and the quarantine of unreadable copies; return the report."""
    out = work_dir(spark, "run-log-validation")
    logs = read_table(spark, data_dir, "run_logs")
    report = RL.run_log_validation(logs)
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    logs.join(report.where("status = 'unreadable'").select("log_id"), "log_id", "left_semi").write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    return report


def write_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-emit every scanned run as a one-line JSON log file; return (log_id, file_name, body)."""
    out = work_dir(spark, "run-log-files")
    bodies = RL.log_bodies(_runs(spark, data_dir))
    bodies.write.mode("overwrite").parquet(f"{out}/index")
    bodies = spark.read.parquet(f"{out}/index")
    RL.write_log_files(bodies, f"{out}/files")
    return bodies.select("log_id", "file_name", "body")


def upsert_run_registry(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge readable copies into a versioned registry table, in batches and then again.

    Each merge writes a new version folder; the second pass over the same input
    must and does leave the registry unchanged.
    """
    out = work_dir(spark, "registry")
    copies = RL.readable_copies(read_table(spark, data_dir, "run_logs"))
    current = None
    version = 0
    for again in range(2):
        for b in range(batches):
            part = copies.where(F.pmod(F.xxhash64("log_id"), F.lit(batches)) == b)
            merged = runs_plan.merge_registry(current, part)
            version += 1
            merged.write.mode("overwrite").parquet(f"{out}/version={version}")
            current = spark.read.parquet(f"{out}/version={version}")
    return current


def convergence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_plan.convergence_curves(_runs(spark, data_dir))


def compare_runs_at_equal_times(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    """Validation losses of each configuration's runs after equal training times."""
    return runs_plan.losses_at_equal_times(runs_plan.convergence_curves(_runs(spark, data_dir)), step)


def time_to_target_loss(spark: SparkSession, data_dir: str, target: float = 0.25) -> DataFrame:
    return runs_plan.first_reach(_runs(spark, data_dir), target).select("log_id", "epoch", "elapsed_s")


def best_configuration(spark: SparkSession, data_dir: str, metric: str = "accuracy_val") -> DataFrame:
    return runs_plan.best_configuration(_runs(spark, data_dir), metric)


def accuracy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_plan.accuracy_table(_runs(spark, data_dir))


def scaling_speedup(spark: SparkSession, data_dir: str, target: float = 0.25) -> DataFrame:
    return runs_plan.scaling_speedup(_runs(spark, data_dir), target)


# ---------------------------------------------------------------- loss events, batch

def _current(spark, data_dir):
    return L.current_losses(read_table(spark, data_dir, "epoch_losses"))


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loss_history(_current(spark, data_dir))


def early_stopping(spark: SparkSession, data_dir: str, window: int = config.WINDOW,
                   eps: float = config.EPSILON) -> DataFrame:
    return L.stop_positions(_current(spark, data_dir), window, eps).where("n_losses > 0").select("run_id", "stop_epoch")


def epochs_to_stop_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _current(spark, data_dir)
    return L.epochs_to_stop_by_config(current, L.stop_positions(current))


def late_loss_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lateness_bands(read_table(spark, data_dir, "epoch_losses"))


# ---------------------------------------------------------------- snapshots

def _snapshots(spark, data_dir):
    return read_table(spark, data_dir, "weight_snapshots")


def snapshot_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots_plan.snapshot_sparsity(_snapshots(spark, data_dir))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots_plan.snapshot_drift(_snapshots(spark, data_dir))


def top_weighted_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return snapshots_plan.top_weighted_features(_snapshots(spark, data_dir), k)


def snapshot_loss_curve(spark: SparkSession, data_dir: str, topic: str = config.TOPIC,
                        lam: float = config.LAMBDA, validation_shard: str = "test_pt0") -> DataFrame:
    snaps = _snapshots(spark, data_dir)
    val = _corpus(spark, data_dir, topic).where(F.col("shard") == validation_shard)
    res = snapshots_plan.evaluate_snapshots(val, snaps, "shard", lam, [validation_shard])
    return snaps.select("snapshot_id", "run_id", "epoch").join(res, "snapshot_id", "left").select(
        "snapshot_id", "run_id", "epoch", "loss", "accuracy")


def best_snapshot_per_run(spark: SparkSession, data_dir: str, topic: str = config.TOPIC) -> DataFrame:
    curve = snapshot_loss_curve(spark, data_dir, topic)
    eligible = F.when(F.col("loss").isNotNull(), F.struct("loss", "snapshot_id", "epoch"))
    best = curve.groupBy("run_id").agg(F.min(eligible).alias("b"), F.count(F.lit(1)).alias("snapshots"))
    return best.where(F.col("b").isNotNull()).select("run_id", "b.snapshot_id", "b.epoch", "b.loss", "snapshots")


def run_summary(spark: SparkSession, data_dir: str, topic: str = config.TOPIC) -> DataFrame:
    """Latest snapshot of every run, its configuration from the loss events and its accuracy.

    Both accuracies are null when a story of either part stores a key beyond the snapshot.
    """
    snaps = _snapshots(spark, data_dir)
    latest_keys = snaps.groupBy("run_id").agg(F.max(F.struct("epoch", "snapshot_id")).alias("k")).select(
        "run_id", F.col("k.snapshot_id").alias("snapshot_id"))
    latest = snaps.join(latest_keys.select("snapshot_id"), "snapshot_id", "left_semi")
    corpus = _corpus(spark, data_dir, topic)
    whole = F.count(F.lit(1)) == F.count("n")
    acc = snapshots_plan.evaluate_snapshots(corpus, latest, "part", values=["train", "test"]).groupBy("snapshot_id").agg(
        *[F.when(whole, F.max(F.when(F.col("part") == p, F.col("accuracy")))).alias(p) for p in ("train", "test")])
    cur = _current(spark, data_dir).groupBy("run_id").agg(
        F.max(F.struct("epoch", "n_workers", "subset_size")).alias("c"))
    return latest_keys.join(cur, "run_id", "left").join(acc, "snapshot_id", "left").select(
        "run_id", "snapshot_id", F.col("c.n_workers").alias("n_workers"), F.col("c.subset_size").alias("subset_size"),
        F.col("c.epoch").alias("epochs_run"), F.col("train").alias("accuracy_train"),
        F.col("test").alias("accuracy_test"))


# ---------------------------------------------------------------- streams

def _loss_stream(spark, data_dir, derived, **params):
    job = LossStreamJob(spark, work_dir(spark, "loss-stream"), derived, **params)
    job.run(data_dir)
    return job


def dedupe_loss_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loss per (run_id, epoch) from the at-least-once event stream."""
    return _loss_stream(spark, data_dir, []).result("current").select(
        "run_id", "epoch", "event_id", "n_workers", "subset_size", "loss_time", "loss_val")


def stream_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loss_stream(spark, data_dir, ["stops"]).result("stops")


def stream_loss_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loss_stream(spark, data_dir, ["history"]).result("history")


def stream_time_to_target(spark: SparkSession, data_dir: str, target: float = 0.25) -> DataFrame:
    return _loss_stream(spark, data_dir, ["time_to_target"], target=target).result("time_to_target")


def stream_windowed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loss_stream(spark, data_dir, ["windows"]).result("windows")


def score_new_vector_lines_stream(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Score arriving vector lines exactly once with one snapshot; bad lines to the quarantine."""
    snap = model.select_snapshot(_snapshots(spark, data_dir), snapshot_id)
    length = snap.select(F.size("weights").alias("n")).first()
    weights = model.snapshot_weights(snap).select("idx", "weight")
    job = ScoringStream(spark, work_dir(spark, "scoring-stream"), weights, length["n"] if length else 0)
    job.run(data_dir)
    return job.result()


def stream_coordinate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    job = CoordinateStatsStream(spark, work_dir(spark, "coordinate-stream"))
    job.run(data_dir)
    return job.result()


def resume_training_from_snapshot(spark: SparkSession, data_dir: str, topic: str = config.TOPIC,
                                  max_epochs: int = config.MAX_EPOCHS) -> DataFrame:
    """Restart every snapshotted run from its latest snapshot and recorded losses.

    Returns one row per run: the snapshot used, the epoch it resumed from, the last
    epoch run, the epoch where the stopping rule fired (null at the epoch limit)
    and the last validation loss. Final weights and loss history are written.
    """
    out = work_dir(spark, "resume")
    frame, result = experiments.resume_from_snapshots(
        _examples(spark, data_dir), _topics(spark, data_dir), _snapshots(spark, data_dir),
        _current(spark, data_dir), out, topic, max_epochs)
    if result is not None:
        result.history_frame(spark).write.mode("overwrite").parquet(f"{out}/history")
    return frame
