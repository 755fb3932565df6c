"""Prompt templates and executor-side helpers for chunking text and calling a language model."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle

SUMMARIZE_INSTRUCTION = "Summarize these cloud cost lines in plain English. Give their number, total and largest parts."
MERGE_INSTRUCTION = "Merge these summaries of different cloud cost lines into one, in plain English. Add up their figures."
LABEL_INSTRUCTION = "Name the likely cause of this cloud cost spike. Answer with exactly one of these labels:"

# Characters reserved for the instruction in each prompt.
INSTRUCTION_CHARS = 400
_MAX_ATTEMPTS = 3

Model = Callable[[str], str]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_texts(texts: Iterable[str], max_chars: int) -> Iterator[str]:
    """Join texts, one per line, into blocks of at most ``max_chars`` characters. Longer texts span multiple blocks."""
    lines: list[str] = []
    block_chars = 0
    for text in texts:
        line = text.replace("\r", " ").replace("\n", " ")
        for start in range(0, len(line), max_chars):
            chunk = line[start : start + max_chars]
            if block_chars + len(chunk) > max_chars:
                yield "\n".join(lines)
                lines, block_chars = [], 0
            lines.append(chunk)
            block_chars += len(chunk) + 1
    if lines:
        yield "\n".join(lines)


def summarize_block(model: Model, instruction: str, max_chars: int, block: str) -> str:
    """Summarize one block, retrying empty or oversized responses. The size limit ensures each pass shrinks the text."""
    max_summary_chars = max_chars // 4
    for _ in range(_MAX_ATTEMPTS):
        response = model(
            f"{instruction} Use at most {max_summary_chars} characters.\n\n{block}"
        ).strip()
        if 0 < len(response) <= max_summary_chars:
            return response
    raise ValueError(
        f"the model's summary has {len(response)} characters, but must have 1 to {max_summary_chars}"
    )


def summarize_batches(
    model: Model, instruction: str, max_chars: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Summarize a partition's texts block by block, buffering one block at a time."""
    for block in pack_texts(
        (text for batch in batches for text in batch["text"]), max_chars
    ):
        yield pd.DataFrame(
            {"text": [summarize_block(model, instruction, max_chars, block)]}
        )


def build_label_prompt(labels: Sequence[str], text: str) -> str:
    """Build the prompt for classifying ``text`` as one of ``labels``."""
    return f"{LABEL_INSTRUCTION} {', '.join(labels)}\n\n{text}"


def pick_label(
    model: Model, labels: Sequence[str], fallback: str, max_chars: int, text: str
) -> str:
    """Return the first label in the model's response (whole-word, case-insensitive match), or ``fallback``."""
    while len(text) > max_chars:
        text = "\n".join(
            summarize_block(model, SUMMARIZE_INSTRUCTION, max_chars, block)
            for block in pack_texts([text], max_chars)
        )
    label_lookup = {label.lower(): label for label in labels}
    label_pattern = "|".join(
        map(re.escape, sorted(label_lookup, key=len, reverse=True))
    )
    match = re.search(
        rf"(?<!\w)(?:{label_pattern})(?!\w)",
        model(build_label_prompt(labels, text)).lower(),
    )
    return label_lookup[match[0]] if match else fallback
