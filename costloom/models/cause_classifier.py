"""A likely-cause classifier trained on manually labelled notes.

Uses complement naive Bayes over hashed tokens: training is a single aggregation, model size is independent of
the vocabulary, and the model tolerates some label noise and class imbalance.
"""

import logging
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, coalesce, col, count, lit

from costloom.operators.causes import CAUSES, UNKNOWN
from costloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LABELS_TABLE = "insights/note_causes"
ACCURACY_TABLE = "audit/cause_classifier_accuracy"

WORD_BUCKETS = 2**15
# Smoothing applies to every hash bucket, even empty ones, so a value of 1 would overwhelm a small training set.
SMOOTHING = 0.1


def train(notes: DataFrame) -> PipelineModel | None:
    """Fit a model to predict ``cause`` from ``note_text`` on notes with a valid cause, or return None without any."""
    labelled_notes = notes.filter(col("cause").isin(*CAUSES)).fillna({"note_text": ""})
    causes = sorted(
        row.cause for row in labelled_notes.select("cause").distinct().collect()
    )
    if not causes:
        return None
    # Tokens must start with a letter, since amounts and IDs are not predictive of the cause.
    tokenizer = RegexTokenizer(
        inputCol="note_text",
        outputCol="words",
        gaps=False,
        pattern=r"\p{L}[\p{L}\p{N}_]*",
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    training_data = hashing_tf.transform(
        tokenizer.transform(labelled_notes)
    ).withColumn("label", array_position(lit(causes), col("cause")) - 1)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="likely_cause", labels=causes
    )
    classifier = NaiveBayes(modelType="complement", smoothing=SMOOTHING).fit(
        training_data
    )
    return PipelineModel([tokenizer, hashing_tf, classifier, label_decoder])


def predict_causes(notes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted ``likely_cause`` to each note, or 'unknown' if ``model`` is None."""
    if model is None:
        return notes.withColumn("likely_cause", lit(UNKNOWN))
    return model.transform(notes.fillna({"note_text": ""})).select(
        *notes.columns, "likely_cause"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and prediction accuracy of notes that have a valid ground-truth cause."""
    is_correct = col("likely_cause") == col("cause")
    return predictions.filter(col("cause").isin(*CAUSES)).agg(
        count("*").alias("held_out_notes"),
        avg(is_correct.cast("double")).alias("accuracy"),
    )


def train_and_label(notes: DataFrame, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Train on the labelled notes before ``cutoff``, save the model, and predict causes for all other notes.

    Publishes and returns the predictions. Also publishes their accuracy on the held-out notes.
    """
    is_training = coalesce(
        (col("usage_date") < cutoff) & col("cause").isin(*CAUSES), lit(False)
    )
    model = train(notes.filter(is_training))
    model_path = None
    if model is not None:
        model_path = f"{warehouse.root}/models/cause_classifier/{uuid.uuid4().hex}"
        model.save(model_path)
        model = PipelineModel.load(model_path)
    predictions = predict_causes(notes.filter(~is_training), model)
    labels = warehouse.publish(
        LABELS_TABLE, predictions.select("note_id", "cause", "likely_cause")
    )
    report = warehouse.publish(
        ACCURACY_TABLE,
        accuracy(labels).withColumn("model_path", lit(model_path).cast("string")),
    )
    log.info("cause classifier: %s", report.first().asDict())
    return labels
