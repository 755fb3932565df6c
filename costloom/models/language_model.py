"""Summarization and classification with a caller-supplied language model.

The model is any picklable function that maps a prompt to a response. It runs on the executors, and each
pass is materialized before the next begins, so losing an executor does not repeat paid requests.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, pandas_udf

from costloom.models import prompts
from costloom.operators.causes import CAUSES, UNKNOWN
from costloom.sources.scratch import materialize

# Maximum tasks per pass. Larger inputs result in more requests per task.
MAX_TASKS = 20_000


@dataclass(frozen=True)
class LanguageModel:
    """A completion function and its prompt size limit. ``requests_per_task`` controls parallelism."""

    complete: Callable[[str], str]
    max_prompt_chars: int = 16_000
    requests_per_task: int = 16

    def __post_init__(self) -> None:
        if self.max_prompt_chars < 2 * prompts.INSTRUCTION_CHARS:
            raise ValueError(
                f"max_prompt_chars must be at least {2 * prompts.INSTRUCTION_CHARS}"
            )

    def summarize(self, evidence: DataFrame) -> DataFrame:
        """Return one row with a ``summary`` of all non-null ``evidence`` texts, or a null summary if there are none.

        Texts are batched into requests, and the responses are merged repeatedly until one summary remains.
        """
        max_chars = self.max_prompt_chars - prompts.INSTRUCTION_CHARS
        texts = evidence.select(col("evidence").alias("text")).where(
            col("text").isNotNull()
        )
        instruction = prompts.SUMMARIZE_INSTRUCTION
        while True:
            texts = materialize(texts, "summary-pass")
            row_count, total_chars = texts.agg(
                count("*"), F.sum(length("text") + 1)
            ).first()
            if row_count == 0 or (
                row_count == 1 and instruction == prompts.MERGE_INSTRUCTION
            ):
                return texts.agg(F.max("text").alias("summary"))
            num_tasks = min(
                math.ceil(total_chars / (max_chars * self.requests_per_task)), MAX_TASKS
            )
            summarize_fn = partial(
                prompts.summarize_batches, self.complete, instruction, max_chars
            )
            texts = (
                texts.repartition(num_tasks)
                .sortWithinPartitions("text")
                .mapInPandas(summarize_fn, "text string")
            )
            instruction = prompts.MERGE_INSTRUCTION

    def classify(
        self, df: DataFrame, text_col: str, labels: Sequence[str] = CAUSES
    ) -> DataFrame:
        """Add ``likely_cause``, the label that the model predicts for ``text_col``.

        The result is 'unknown' if the response contains no label, and null if the text is null. Text that exceeds
        the prompt size limit is summarized first.
        """
        max_chars = self.max_prompt_chars - max(
            prompts.INSTRUCTION_CHARS, len(prompts.build_label_prompt(labels, ""))
        )
        if max_chars < prompts.INSTRUCTION_CHARS:
            raise ValueError("the labels leave no room for text in a prompt")
        classify_text = partial(
            prompts.pick_label, self.complete, tuple(labels), UNKNOWN, max_chars
        )

        @pandas_udf("string")
        def classify_udf(texts: pd.Series) -> pd.Series:
            return texts.map(classify_text, na_action="ignore")

        return materialize(
            df.withColumn("likely_cause", classify_udf(text_col)), "labels"
        )
