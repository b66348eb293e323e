"""Jobs that train, tune, evaluate and save a detector from the flagged and verified corpora."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, xxhash64

from postlens.defaults import LANGUAGE, PERIOD, SEED
from postlens.functions.strings import strip_carriage_returns
from postlens.ml import metrics
from postlens.ml.detector import Detector, score, score_encoded
from postlens.ml.encoders import (
    Encoder,
    NormalizingEncoder,
    StoredTransformer,
    TokenEncoder,
    TransformerEncoder,
    embed,
    repartition_for_encoding,
)
from postlens.ml.encodings import ENCODING, Classifier
from postlens.ml.fitting import Grid, tune
from postlens.ml.store import save_detector
from postlens.operators.curation import union_with_labels
from postlens.operators.lookup import lookup_join
from postlens.operators.normalization import Normalizer
from postlens.operators.sampling import (
    TEST,
    TRAIN,
    UNUSED,
    ClassSampler,
    assign_split,
    with_post_ids,
    drop_null_text,
)
from postlens.plans.corpora import consolidate_corpus, verified_text_corpus
from postlens.plans.extraction import write_flagged_corpus, write_verified_corpus
from postlens.plans.reporting import log_report
from postlens.schemas import BATCH_COLUMN, FLAGGED, VERIFIED
from postlens.sources.csv_files import read_csv
from postlens.sources.filesystem import FileSystem, require_separate_paths
from postlens.sources.tables import create_small_table
from postlens.workspace import (
    materialize,
    run_actions_concurrently,
    get_shuffle_partitions,
)

# Columns that `Training.scored_posts` reports for each post.
OUTCOME_COLUMNS = ("split", "reg_param", "threshold", "probability", "prediction")


@dataclass(frozen=True)
class Evaluation:
    """Classifier metrics on the train and test splits. Undefined metrics are None."""

    n_test: int
    train_accuracy: float | None
    test_accuracy: float | None
    weighted_f1: float | None
    test_auc: float | None


@dataclass(frozen=True)
class TrainingReport:
    """The class sizes before and after balancing, the best hyperparameters and their metrics."""

    n_pos: int
    n_neg: int
    n_used: int
    reg_param: float
    max_iter: int
    threshold: float
    evaluation: Evaluation


@dataclass(frozen=True)
class Training:
    """The output of a training run. ``posts`` holds all posts with text and their ``split``."""

    detector: Detector
    report: TrainingReport
    posts: DataFrame

    def scored_posts(self) -> DataFrame:
        """Score all posts, including unused ones, and add the best hyperparameters as columns."""
        best_params = {
            name: lit(getattr(self.report, name)) for name in ("reg_param", "threshold")
        }
        posts = _repartition_for_encoder(self.detector.encoder, self.posts)
        return score(posts, [self.detector]).withColumns(best_params)


@dataclass(frozen=True)
class _SplitPlan:
    """The class sizes, and the expression that derives ``split`` from a post's ID and label."""

    n_pos: int
    n_neg: int
    n_used: int
    split: Column


def train_detector(
    spark: SparkSession,
    flagged: str,
    verified: str,
    model_path: str,
    roc_path: str,
    limit: int = 0,
    uncased: bool = False,
    transformer: str | None = None,
    lexicon: str | None = None,
    lines: bool = False,
    id_column: str | None = None,
    parallel_fits: int = Grid.parallelism,
    seed: int = SEED,
) -> Training:
    """Train a detector on two corpora, and save it with its test ROC curve.

    The corpora are canonical CSV, or text with one post per line if ``lines`` is set. Both classes
    are downsampled to the minority class size, capped at ``limit`` (0 means no limit). Texts are
    encoded as hashed tokens, or by ``transformer``: a folder with an exported model, or a Parquet
    table of stored models. If ``lexicon``, a Parquet table of spellings, is given, texts are
    normalised first. ``id_column`` optionally names a unique key column to identify scored posts.
    """
    for source in filter(None, (flagged, verified, transformer, lexicon)):
        require_separate_paths(spark, source, model_path)
    encoder = choose_encoder(spark, uncased, transformer, lexicon)
    posts = (load_line_corpora if lines else load_corpora)(spark, flagged, verified)
    id_exprs = [col(id_column).alias("post_id")] if id_column else []
    digest = xxhash64(id_column or "tweet_text").alias("_digest")
    posts = posts.select(*id_exprs, "label", digest, "tweet_text")

    def ensure_post_ids(df: DataFrame) -> DataFrame:
        if id_column:
            return df.repartition(get_shuffle_partitions(spark), "post_id")
        return with_post_ids(df, by=["label", "_digest"])

    if limit:
        # Sample using the digests, then fetch only the sampled posts' text in a second scan.
        ids = materialize(ensure_post_ids(posts.drop("tweet_text")))
        split_plan = _plan_split(ids, limit, seed)
        sampled_digests = (
            ids.filter(split_plan.split != UNUSED).groupBy("_digest").count()
        )
        matched_posts = lookup_join(
            posts, materialize(sampled_digests), ["_digest"]
        ).filter(isnotnull("count"))
        all_posts = ensure_post_ids(posts)
        candidate_posts = ensure_post_ids(matched_posts.drop("count"))
    else:
        # Materialize in evenly sized partitions to avoid reparsing and to encode on all cores.
        all_posts = candidate_posts = materialize(ensure_post_ids(posts))
        split_plan = _plan_split(all_posts, limit, seed)
    grid = Grid(parallelism=parallel_fits)
    return _train(
        all_posts.drop("_digest"),
        candidate_posts,
        split_plan,
        encoder,
        model_path,
        roc_path,
        grid,
        seed,
    )


def raw_to_detector(
    records: DataFrame,
    messages: DataFrame,
    target: str,
    language: str = LANGUAGE,
    period: str = PERIOD,
    **options,
) -> Training:
    """Curate both raw sources and train on the result, passing ``options`` to `train_detector`.

    Overwrites ``flagged``, ``verified``, ``model`` and ``roc.txt`` in the folder ``target``.
    """
    spark = records.sparkSession
    flagged = f"{target}/flagged"
    verified = f"{target}/verified"
    run_actions_concurrently(
        spark,
        lambda: write_flagged_corpus(records, flagged, language, period),
        lambda: write_verified_corpus(messages, verified, language),
    )
    model_path = f"{target}/model"
    roc_path = f"{target}/roc.txt"
    return train_detector(spark, flagged, verified, model_path, roc_path, **options)


def line_corpora_to_detector(
    spark: SparkSession, flagged_folders: str, records: str, target: str, limit: int = 0
) -> Training:
    """Build both line-delimited corpora from committed text output, and train a detector on them.

    ``flagged_folders`` is a pattern for folders of flagged posts, and ``records`` holds the hourly
    text records. Overwrites ``flagged``, ``verified``, ``model`` and ``roc.txt`` in ``target``.
    """
    flagged = f"{target}/flagged"
    verified = f"{target}/verified"
    run_actions_concurrently(
        spark,
        lambda: consolidate_corpus(spark, flagged_folders, flagged),
        lambda: verified_text_corpus(spark, records, verified),
    )
    model_path = f"{target}/model"
    roc_path = f"{target}/roc.txt"
    return train_detector(
        spark, flagged, verified, model_path, roc_path, limit, lines=True
    )


def choose_encoder(
    spark: SparkSession, uncased: bool, transformer: str | None, lexicon: str | None
) -> Encoder:
    """Build the encoder specified by the `train_detector` options."""
    if not transformer:
        encoder = TokenEncoder(uncased)
    elif FileSystem(spark, transformer).exists(f"{transformer}/model.onnx"):
        encoder = TransformerEncoder(transformer, uncased)
    else:
        encoder = StoredTransformer.from_table(spark.read.parquet(transformer), uncased)
    if not lexicon:
        return encoder
    normalizer = Normalizer(lexicon=spark.read.parquet(lexicon), fold=uncased)
    return NormalizingEncoder(normalizer, encoder)


def load_corpora(spark: SparkSession, flagged: str, verified: str) -> DataFrame:
    """Read, label and union two CSV corpora with the same columns, dropping rows with null text."""
    corpora = (read_csv(spark, path, trust_header=True) for path in (flagged, verified))
    return drop_null_text(
        union_with_labels(*(corpus.drop(BATCH_COLUMN) for corpus in corpora))
    )


def load_line_corpora(spark: SparkSession, flagged: str, verified: str) -> DataFrame:
    """Read two text files or folders as labelled posts, one per non-empty line."""
    text = strip_carriage_returns("value").alias("tweet_text")
    corpora = (
        spark.read.text(path, lineSep="\n").select(text) for path in (flagged, verified)
    )
    return union_with_labels(*corpora).filter(col("tweet_text") != "")


def train_on_posts(
    posts: DataFrame,
    encoder: Encoder,
    model_path: str,
    roc_path: str,
    limit: int = 0,
    grid: Grid = Grid(),
    seed: int = SEED,
) -> Training:
    """Train, tune, evaluate and save a detector from ``post_id, label, tweet_text`` rows.

    Both classes are downsampled to the minority class size, capped at ``limit`` (0 means no limit).
    Only the train split influences the model. The test ROC curve is written to ``roc_path`` as a
    single line.
    """
    posts = drop_null_text(posts)
    split_plan = _plan_split(posts, limit, seed)
    return _train(posts, posts, split_plan, encoder, model_path, roc_path, grid, seed)


def _plan_split(ids: DataFrame, limit: int, seed: int) -> _SplitPlan:
    sampler = ClassSampler(ids, seed=seed)
    n_pos = sampler.sizes[FLAGGED]
    n_neg = sampler.sizes[VERIFIED]
    if not n_pos or not n_neg:
        raise ValueError(
            f"both classes need posts; found {n_pos} flagged and {n_neg} verified"
        )
    n_used = 2 * sampler.balanced_size(limit)
    return _SplitPlan(n_pos, n_neg, n_used, balanced_split(sampler, limit, seed))


def _train(
    posts: DataFrame,
    candidate_posts: DataFrame,
    split_plan: _SplitPlan,
    encoder: Encoder,
    model_path: str,
    roc_path: str,
    grid: Grid,
    seed: int,
) -> Training:
    """Train, evaluate and save a detector.

    Only ``candidate_posts`` is scanned: a subset of ``posts`` that must include every sampled post.
    """
    spark = posts.sparkSession
    examples = encode_examples(
        candidate_posts.withColumn("split", split_plan.split), encoder
    )

    tuning = tune(
        examples.filter(col("split") == TRAIN), "post_id", encoder.size, grid, seed=seed
    )
    detector = Detector(encoder, tuning.classifier)
    best_params = tuning.best
    scored = score_examples(examples, tuning.classifier)
    evaluation, *_ = run_actions_concurrently(
        spark,
        lambda: evaluate(scored),
        lambda: save_detector(spark, detector, model_path),
        lambda: _write_test_roc_curve(scored, roc_path),
    )

    report = TrainingReport(
        n_pos=split_plan.n_pos,
        n_neg=split_plan.n_neg,
        n_used=split_plan.n_used,
        reg_param=best_params.reg_param,
        max_iter=best_params.max_iter,
        threshold=best_params.threshold,
        evaluation=evaluation,
    )
    return Training(
        detector, log_report(report), posts.withColumn("split", split_plan.split)
    )


def build_training_set(
    posts: DataFrame, encoder: Encoder, target: str, limit: int = 0, seed: int = SEED
) -> DataFrame:
    """Overwrite a Parquet table with balanced, split and encoded posts, for reuse across fits.

    The table has ``post_id, tweet_text, features, label, split``. Returns the available, sampled,
    train and test post counts for each label.
    """
    spark = posts.sparkSession
    posts = drop_null_text(posts)
    sampler = ClassSampler(posts, seed=seed)
    sampled_posts = posts.withColumn(
        "split", balanced_split(sampler, limit, seed)
    ).filter(_is_used())
    embedded = embed(_repartition_for_encoder(encoder, sampled_posts), encoder)
    examples = embedded.select("post_id", "tweet_text", "features", "label", "split")
    examples.write.parquet(target, "overwrite")

    class_sizes = [
        {"label": label, "n_available": size} for label, size in sampler.sizes.items()
    ]
    available_counts = create_small_table(
        spark, class_sizes, "label int, n_available bigint"
    )
    stored_examples = (
        spark.read.schema(examples.schema).parquet(target).select("label", "split")
    )
    return (
        stored_examples.unionByName(available_counts, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.max("n_available").alias("n_available"),
            count("split").alias("n_kept"),
            count_if(col("split") == TRAIN).alias("n_train"),
            count_if(col("split") == TEST).alias("n_test"),
        )
    )


def balanced_split(sampler: ClassSampler, limit: int = 0, seed: int = SEED) -> Column:
    """Assign ``train`` or ``test`` to a class-balanced sample, and ``unused`` to other posts."""
    is_sampled = sampler.keep(sampler.balanced_size(limit))
    return when(is_sampled, assign_split("post_id", seed=seed)).otherwise(UNUSED)


def encode_examples(posts: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode the train and test posts, and materialize them to shared storage for reuse."""
    encoded = encoder.encode(
        _repartition_for_encoder(encoder, posts.filter(_is_used()))
    )
    return materialize(encoded.select("post_id", "label", "split", ENCODING))


def score_examples(examples: DataFrame, classifier: Classifier) -> DataFrame:
    """Score encoded examples and materialize them to shared storage without the large encodings."""
    scored = score_encoded(examples, classifier)
    return materialize(
        scored.select("label", "split", "margin", "probability", "prediction")
    )


def evaluate(scored: DataFrame) -> Evaluation:
    """Compute train and test metrics from the output of `score_examples`."""
    report_rows, auc_row = run_actions_concurrently(
        scored.sparkSession,
        lambda: metrics.classification_report(scored, ["split"]).collect(),
        lambda: metrics.exact_auc(scored.filter(col("split") == TEST)).first(),
    )
    metrics_by_split = {row.split: row.asDict() for row in report_rows}
    train_metrics = metrics_by_split.get(TRAIN, {})
    test_metrics = metrics_by_split.get(TEST, {})
    return Evaluation(
        n_test=auc_row.n_pos + auc_row.n_neg,
        train_accuracy=train_metrics.get("accuracy"),
        test_accuracy=test_metrics.get("accuracy"),
        weighted_f1=test_metrics.get("weighted_f1"),
        test_auc=auc_row.auc,
    )


def _write_test_roc_curve(scored: DataFrame, path: str) -> None:
    curve = metrics.roc_line(scored.filter(col("split") == TEST)).first().curve
    FileSystem(scored.sparkSession, path).write(path, curve.encode())


def _repartition_for_encoder(encoder: Encoder, posts: DataFrame) -> DataFrame:
    return repartition_for_encoding(posts) if encoder.costly else posts


def _is_used() -> Column:
    return col("split") != UNUSED
