"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the density features is learned from the labelled data, so it covers the same languages. To
avoid target leakage, the labelled texts are split into folds, and each fold's features use a lexicon fitted on the
other folds. The trees therefore train on out-of-fold features that behave like those of unseen texts. The last
fold is held out from tree training and used for calibration.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from costloom.llm.arrays import text_batches
from costloom.llm.frames import stored, temp_column_name
from costloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    document_frequencies,
    extract_features,
)

_NUM_FOLDS = 4
_BATCH_BYTES = 8 << 20
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, classifier and calibration model fitted by ``train``."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Set ``score`` to the probability (0 to 1) that the full ``text`` is toxic. No other column is used.

        Null and empty texts are scored as having no words. Rows are independent, so identical texts get identical
        scores. Other columns pass through, and there is no shuffle.
        """
        row_col = temp_column_name()
        features_df = docs.select(
            struct("*").alias(row_col),
            _feature_vector([self.lexicon], lit(0)).alias("features"),
        )
        scored = self.calibration.transform(_with_tree_score(self.trees, features_df))
        score_col = temp_column_name()
        unpacked = scored.select(f"{row_col}.*", col("prediction").alias(score_col))
        return unpacked.withColumn("score", col(score_col)).drop(score_col)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder, so that later jobs can score without the labels."""
        self.trees.save(f"{folder}/trees")
        self.calibration.save(f"{folder}/calibration")
        spark.createDataFrame(pa.table(self.lexicon._asdict())).write.parquet(
            f"{folder}/lexicon"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        lexicon_table = spark.read.parquet(f"{folder}/lexicon").toArrow()
        return cls(
            Lexicon(
                lexicon_table["terms"].combine_chunks(),
                lexicon_table["weights"].to_numpy(),
            ),
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Samples at most ``max_examples`` labels by a hash of their id, and limits the lexicon to ``max_terms`` terms.
    Null labels and ids are ignored, rows are deduplicated, and a document with conflicting labels counts as toxic.
    Identical texts share a fold. With no training examples, every text scores 0.5.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sampled = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id").distinct()
    )
    examples = stored(
        labelled.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS))),
        "toxicity-examples",
    )

    *fold_lexicons, lexicon = _fit_lexicons(examples, max_terms)
    features = _feature_vector(fold_lexicons, col("fold")).alias("features")
    features_df = stored(
        examples.select("doc_id", "fold", "label", lit(1.0).alias("weight"), features),
        "features",
    )
    n_tasks = 1 + features_df.count() // _ROWS_PER_TASK

    # One dummy example per label, with all-zero features and negligible weight, keeps both fits defined on any input.
    dummy_labels = docs.sparkSession.range(0, 2, 1, 1).select(
        col("id").alias("label"), lit(1e-6).alias("weight")
    )
    dummy_examples = dummy_labels.withColumn(
        "features", array_to_vector(array_repeat(lit(0.0), len(FEATURES)))
    )
    train_df = features_df.filter(col("fold") < _NUM_FOLDS - 1).unionByName(
        dummy_examples, allowMissingColumns=True
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=3, minInstancesPerNode=5, weightCol="weight", seed=1
    )
    trees = classifier.fit(
        train_df.repartition(n_tasks, "doc_id")
        .coalesce(n_tasks)
        .sortWithinPartitions("doc_id")
    )

    holdout_df = _with_tree_score(
        trees, features_df.filter(col("fold") == _NUM_FOLDS - 1)
    )
    calibration_df = holdout_df.select("label", "weight", "tree_score").union(
        dummy_labels.withColumn("tree_score", col("label"))
    )
    # The trees produce few distinct scores, so aggregate to one row per score with its weighted toxic rate.
    rates_by_score = calibration_df.groupBy("tree_score").agg(
        (F.sum(col("label") * col("weight")) / F.sum("weight")).alias("label"),
        F.sum("weight").alias("weight"),
    )
    return ToxicityModel(
        lexicon,
        trees,
        IsotonicRegression(featuresCol="tree_score", weightCol="weight").fit(
            rates_by_score
        ),
    )


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""
    term_counts = examples.select("text", "fold", "label").mapInArrow(
        _count_terms, "term string, texts array<long>"
    )
    sum_exprs = [F.sum(col("texts")[class_id]) for class_id in range(2 * _NUM_FOLDS)]
    totals = term_counts.groupBy("term").agg(
        array(*sum_exprs[::2]).alias("clean"), array(*sum_exprs[1::2]).alias("toxic")
    )

    def sum_out_of_fold(counts_col: str) -> Column:
        return sum(col(counts_col)[fold] for fold in range(_NUM_FOLDS)) - coalesce(
            get(counts_col, "fold"), lit(0)
        )

    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    weight = _term_weight(sum_out_of_fold("toxic"), sum_out_of_fold("clean"), base_rate)
    candidates = totals.filter(array_max("toxic") > 0).withColumn(
        "fold", explode(sequence(lit(0), lit(_NUM_FOLDS)))
    )
    toxic_terms = stored(
        candidates.select("fold", "term", weight.alias("weight")).filter(
            col("weight") > 0
        ),
        "toxic-terms",
    )
    ranked = (
        toxic_terms.filter(col("fold") == fold).orderBy(desc("weight"), "term")
        for fold in range(_NUM_FOLDS + 1)
    )
    top_terms_by_fold = (terms.take(max_terms) for terms in ranked)
    return [
        Lexicon(
            pa.array([row.term for row in rows], pa.string()),
            np.array([row.weight for row in rows]),
        )
        for rows in top_terms_by_fold
    ]


def _term_weight(
    n_toxic: Column, n_clean: Column, base_rate: float, z: float = 2.5
) -> Column:
    """Weight a term by how far the Wilson lower bound of its toxic rate exceeds a threshold based on ``base_rate``."""
    n_texts = n_toxic + n_clean
    lower_bound = (
        n_toxic + z**2 / 2 - z * sqrt(try_divide(n_toxic * n_clean, n_texts) + z**2 / 4)
    ) / (n_texts + z**2)
    threshold = min(2 * base_rate, (1 + base_rate) / 2)
    return try_divide(lower_bound - threshold, lit(1 - threshold))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for texts in text_batches(batch["text"], _BATCH_BYTES):
            for terms, counts in document_frequencies(
                texts, classes[: len(texts)], 2 * _NUM_FOLDS
            ):
                yield pa.record_batch({"term": terms, "texts": _to_list_array(counts)})
            classes = classes[len(texts) :]


def _feature_vector(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Build the feature vector for ``text`` using the lexicon at ``lexicon_index``."""

    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for index in np.unique(lexicon_indices):
            mask, lexicon = lexicon_indices.to_numpy() == index, lexicons[index]
            batches = text_batches(
                texts if mask.all() else texts.filter(mask), _BATCH_BYTES
            )
            matrix[mask] = np.concatenate(
                [extract_features(batch, lexicon) for batch in batches]
            )
        return _to_list_array(matrix)

    return array_to_vector(toxicity_features("text", lexicon_index))


def _with_tree_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("tree_score")
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
