"""Dense text features for the toxicity model, and term extraction for fitting its lexicon."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.arrays import offsets_to_parent_indices, sorted_distinct, split_words

FEATURES = (
    "strongest_term",
    "strong_terms",
    "strong_density",
    "weak_density",
    "weighted_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine euch tu te toi ton ta vous votre usted ti tus".split()
# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# A lexicon term is either a whole word with a trailing space, or a prefix (stem) that also matches inflected forms.
_STEM_LENGTHS = range(4, 9)
_STRONG_TERM_THRESHOLD = 0.5


class Lexicon(NamedTuple):
    """Terms with weights from 0 to 1 that measure how strongly each term indicates toxicity."""

    terms: pa.Array
    weights: np.ndarray


def document_frequencies(
    texts: pa.Array, classes: np.ndarray, n_classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of terms with their document frequencies, as one row per term and one column per class."""
    vocab, word_ids, offsets = split_words(texts)
    doc_word_pairs = sorted_distinct(
        offsets_to_parent_indices(offsets) << 32 | word_ids
    )
    for terms in _extract_terms(_normalise_words(vocab)):
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy()[doc_word_pairs & 0xFFFFFFFF]
        doc_term_pairs = sorted_distinct(
            (doc_word_pairs >> 32 << 32 | term_ids)[term_ids >= 0]
        )
        bins = (doc_term_pairs & 0xFFFFFFFF) * n_classes + classes[doc_term_pairs >> 32]
        yield encoded.dictionary, np.bincount(
            bins, minlength=len(encoded.dictionary) * n_classes
        ).reshape(-1, n_classes)


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts with no words get all zeros."""
    vocab, word_ids, offsets = split_words(texts)
    doc_indices = offsets_to_parent_indices(offsets)
    n_words = np.diff(offsets)
    normalised = _normalise_words(vocab)
    weights = np.zeros(len(vocab))
    lexicon_weights = np.append(lexicon.weights, 0.0)
    for terms in _extract_terms(normalised):
        weights = np.maximum(
            weights,
            lexicon_weights[pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()],
        )

    def sum_by_doc(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(
            doc_indices, np.asarray(vocab_values, np.float64)[word_ids], len(texts)
        )

    def max_by_doc(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, doc_indices[positions], values)
        return maxima

    is_pronoun = pc.is_in(normalised, pa.array(SECOND_PERSON)).to_numpy(False)
    hits = np.flatnonzero((weights > 0)[word_ids])
    pronouns = np.flatnonzero(is_pronoun[word_ids])
    hit_weights = weights[word_ids[hits]]
    n_strong_terms = sum_by_doc(weights >= _STRONG_TERM_THRESHOLD)
    word_denom = np.maximum(n_words, 1)
    char_denom = np.maximum(sum_by_doc(pc.utf8_length(vocab)), 1)
    columns = {
        "strongest_term": max_by_doc(hit_weights, hits),
        "strong_terms": n_strong_terms,
        "strong_density": n_strong_terms / word_denom,
        "weak_density": sum_by_doc((weights > 0) & (weights < _STRONG_TERM_THRESHOLD))
        / word_denom,
        "weighted_density": sum_by_doc(weights**2) / word_denom,
        "second_person_rate": sum_by_doc(is_pronoun) / word_denom,
        "second_person_proximity": max_by_doc(
            hit_weights / (1 + _nearest_target_distances(hits, pronouns, doc_indices)),
            hits,
        ),
        "capitals_rate": sum_by_doc(pc.count_substring_regex(vocab, r"\p{Lu}"))
        / char_denom,
        "punctuation_rate": sum_by_doc(pc.count_substring_regex(vocab, r"[\p{P}\p{S}]"))
        / char_denom,
        "exclamation_rate": sum_by_doc(pc.count_substring(vocab, "!")) / word_denom,
        "obfuscation_rate": sum_by_doc(
            pc.match_substring_regex(vocab, r"\pL[0-9@$*#!]+\pL|(\pL[._*-]){3}")
        )
        / word_denom,
        "log_words": np.log1p(n_words),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _normalise_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak within them and strip non-letter characters."""
    words = pc.utf8_trim(pc.utf8_lower(raw_words), "!\"#$%&'()*+,-./:;<=>?@[]^_{|}~")
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    decoded = words.filter(is_non_alpha)
    for symbol, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_with_mask(
        words, is_non_alpha, pc.replace_substring_regex(decoded, r"[^\pL\pM]+", "")
    )


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word terms, then the stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    yield pc.if_else(
        pc.greater(lengths, 0), pc.binary_join_element_wise(words, empty, space), None
    )
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )


def _nearest_target_distances(
    positions: np.ndarray, targets: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in its document, or infinity if none."""
    distances = np.full(len(positions), np.inf)
    for shift in (-1, 0) if len(targets) else ():
        nearest = targets.take(np.searchsorted(targets, positions) + shift, mode="clip")
        is_same_doc = doc_indices[nearest] == doc_indices[positions]
        distances = np.minimum(
            distances, np.where(is_same_doc, np.abs(nearest - positions), np.inf)
        )
    return distances
