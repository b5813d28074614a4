"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script, and its candidate languages are those written in that
script. Candidates are scored with Naive Bayes over character unigrams, character trigrams and the
whole word. Viterbi decoding then finds the best label sequence for each text, with a penalty for
every language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, make_valid_utf8

from searchtrail.functions.arrays import constant_array
from searchtrail.llm.batches import apply_text_udf, iter_text_slices

UNDETERMINED = "und"

# Recognised scripts, by Unicode name. All other letters share one fallback script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Tamil Telugu "
    "Kannada Malayalam Thai Myanmar Georgian Ethiopic Khmer Hangul Hiragana Katakana Han"
).split()

# Minimum fraction of a language's words in a script for it to count as written in that script.
MIN_SCRIPT_SHARE = 0.02

_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_COUNTERS = _NUM_FEATURES + len(SCRIPTS) + 2
_SMOOTHING = 0.05

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language weights for hashed features and for scripts (0 if allowed, otherwise -inf)."""

    languages: list[str]
    weights: np.ndarray
    script_weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the feature counts of all rows with a `text` and a `lang`.

    Counts are pre-aggregated per partition. The model has a fixed size per language, and more than
    `max_languages` languages raise a ValueError. Languages whose texts have no letters are skipped.
    """
    labelled_df = labelled_df.select("lang", make_valid_utf8("text").alias("text"))
    labelled_df = labelled_df.dropna(subset="lang")
    languages_df = (
        labelled_df.select("lang").distinct().orderBy("lang").limit(max_languages + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    script_table = _build_script_table()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_COUNTERS), np.int64)
        for batch in batches:
            for lang_index in batch["language"].unique().to_pylist():
                lang_texts = batch["text"].filter(
                    pc.equal(batch["language"], lang_index)
                )
                for features in (
                    _WordFeatures(texts, script_table)
                    for texts in iter_text_slices(lang_texts)
                ):
                    script_indices = _NUM_FEATURES + features.scripts
                    for indices in (
                        features.letters,
                        features.triples,
                        features.wholes,
                        script_indices,
                    ):
                        counts[lang_index] += np.bincount(
                            indices, minlength=_NUM_COUNTERS
                        )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    lang_index = array_position(constant_array(languages, "string"), col("lang")) - 1
    indexed_df = labelled_df.select(lang_index.alias("language"), "text")
    partial_counts_df = indexed_df.mapInArrow(count_features, "cell long, count long")
    totals = partial_counts_df.groupBy("cell").sum("count").toArrow()
    counts = np.zeros((len(languages), _NUM_COUNTERS), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    nonempty_indices = np.flatnonzero(counts.any(axis=1))
    return _fit_from_counts(
        [languages[i] for i in nonempty_indices], counts[nonempty_indices]
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 30
) -> DataFrame:
    """Predict each row's language from its text and return `doc_id, lang_pred, score, spans`.

    Each span has `start`, `end` (code point offsets, end exclusive) and `lang`. `lang_pred` is the
    language covering the most letters, and `score` is the fraction it covers. `switch_penalty` is
    in natural log units.

    Null texts and texts without letters get `und`, score 0 and no spans, as do all texts if the
    model has no languages. If no language uses a script, all remain candidates for words in it.
    Ties go to the language that sorts first. Texts are never truncated. Rows are labelled
    independently, so null and duplicate ids pass through. Empty input gives empty output.
    """
    script_table = _build_script_table()

    def predict_batch(texts: pa.Array) -> list[tuple]:
        if not model.languages:
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        features = _WordFeatures(texts, script_table)
        paths = viterbi_decode(
            features.scores(model), features.text_bounds, switch_penalty
        )
        return [features.verdict(path, model.languages) for path in paths]

    predictions_df = docs_df.select(
        "doc_id",
        apply_text_udf("text", predict_batch, _PREDICTION_TYPE).alias("verdict"),
    )
    return predictions_df.select("doc_id", "verdict.*")


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> Iterator[list[tuple]]:
    """Yield the best path between consecutive `bounds` as `(start row, end row, column)` runs.

    The forward pass is vectorised across texts, one word per step. `relative_scores` holds the score
    of the best path ending in each language, relative to the best overall. A path that trails by
    more than the penalty is replaced by a switch from the best path, so these scores are enough for
    backtracking.
    """
    lengths = np.diff(bounds)
    rows = bounds[:-1][np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    relative_scores = np.empty_like(scores)
    step_scores = np.zeros((len(rows), scores.shape[1]), scores.dtype)
    for num_active in active_counts.tolist():
        rows = rows[:num_active]
        step_scores = np.maximum(step_scores[:num_active], -penalty) + scores.take(
            rows, axis=0
        )
        step_scores -= np.maximum.reduce(step_scores, axis=1, keepdims=True)
        relative_scores[rows] = step_scores
        rows += 1

    row_numbers = np.arange(len(scores), dtype=np.int32)[:, None]
    last_switch = np.maximum.accumulate(
        np.where(relative_scores < -penalty, row_numbers, -1)
    )
    for text_start, end in pairwise(bounds.tolist()):
        runs = []
        while end > text_start:
            best_state = int(relative_scores[end - 1].argmax())
            start = max(text_start, int(last_switch[end - 1, best_state]) + 1)
            runs.append((start, end, best_state))
            end = start
        yield runs[::-1]


class _WordFeatures:
    """Word offsets and hashed word and character features for a batch of texts, as flat arrays."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray) -> None:
        joined_text = "\n".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        scripts = script_table[code_points]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts = boundaries[scripts[boundaries] > 0]
        ends = boundaries[scripts[boundaries - 1] > 0]
        self.scripts = scripts[starts].astype(np.intp)
        self.letter_bounds = np.append(0, np.cumsum(ends - starts))

        text_starts = 1 + np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1))
        self.text_bounds = np.searchsorted(starts, text_starts)
        text_offsets = np.repeat(text_starts[:-1], np.diff(self.text_bounds))
        self.starts = starts - text_offsets
        self.ends = ends - text_offsets

        is_letter = scripts > 0
        char_hashes = _mix_bits(code_points * is_letter)
        trigram_mask = is_letter[1:-1]
        trigram_hashes = _mix_bits(
            (char_hashes[:-2] * 31 + char_hashes[1:-1]) * 31 + char_hashes[2:] + 1
        )[trigram_mask]
        word_hashes = _mix_bits(self._by_word(trigram_hashes))
        self.letters, self.triples, self.wholes = (
            (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)
            for hashes in (char_hashes[is_letter], trigram_hashes, word_hashes)
        )

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        scores = model.script_weights.T[self.scripts]
        for lang_index, weights in enumerate(model.weights):
            ngram_scores = self._by_word(weights[self.letters] + weights[self.triples])
            scores[:, lang_index] += ngram_scores + weights[self.wholes]
        return scores

    def verdict(self, path: list[tuple], languages: list[str]) -> tuple:
        """Return a text's dominant language, the fraction of letters it covers, and the spans."""
        if not path:
            return UNDETERMINED, 0.0, []
        letter_counts = np.zeros(len(languages))
        for start, end, lang_index in path:
            letter_counts[lang_index] += (
                self.letter_bounds[end] - self.letter_bounds[start]
            )
        spans = [
            (self.starts[start], self.ends[end - 1], languages[i])
            for start, end, i in path
        ]
        return (
            languages[letter_counts.argmax()],
            letter_counts.max() / letter_counts.sum(),
            spans,
        )

    def _by_word(self, letter_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            letter_values, self.letter_bounds[:-1], dtype=letter_values.dtype
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return values ^ (values >> 15)


def _build_script_table() -> np.ndarray:
    """Map code points to script ids: 0 for non-letters, 2+ for `SCRIPTS`, 1 for other letters."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    table = np.zeros(len(all_chars), np.uint8)
    char_classes = [r"\p{L}", *(rf"[\p{{Script={name}}}&&\p{{L}}]" for name in SCRIPTS)]
    for script_id, char_class in enumerate(char_classes, 1):
        for match in regex.finditer(f"(?V1){char_class}+", all_chars):
            table[match.start() : match.end()] = script_id
    return table


def _fit_from_counts(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit weights, smoothing towards the cross-language mean so unseen features are neutral."""
    feature_probs, script_probs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts, [_NUM_FEATURES])
    )
    mean_probs = feature_probs.sum(axis=0) / max(1, len(languages)) + 1e-12
    weights = np.log(_SMOOTHING + (1 - _SMOOTHING) * feature_probs / mean_probs)
    uses_script = script_probs >= MIN_SCRIPT_SHARE
    script_weights = np.where(uses_script | ~uses_script.any(axis=0), 0, -np.inf)
    return LanguageModel(languages, weights, script_weights.astype(np.float32))
