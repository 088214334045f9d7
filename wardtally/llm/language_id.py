"""Identify languages with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, each filter's strongest response in a window
is kept, and a softmax turns these into probabilities. The network is trained in numpy on a bounded sample and
then applied inside tasks to all windows of every text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.arrays import lengths_to_offsets, concat_ranges
from wardtally.llm.corpus import sanitize_text, select_texts
from wardtally.llm.tasks import Batches, map_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
_EMBEDDING_DIM = 8
_FILTER_WIDTHS = np.repeat([1, 2, 3, 5], [4, 12, 16, 16])
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
# All filters share one kernel of the greatest width, in which each may use only its first positions.
_KERNEL_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
    < _FILTER_WIDTHS * _EMBEDDING_DIM
)
_WINDOWS_PER_DOCUMENT = 4
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """The languages learned and the weights of the network, a few thousand numbers."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probability for each language: the mean over its windows, weighted by their length."""
        lengths = np.array([max(len(text), 1) for text in texts])
        counts = -(-lengths // WINDOW_BYTES)
        windows = _build_windows(
            [
                text.ljust(count * WINDOW_BYTES, b"\0")
                for text, count in zip(texts, counts)
            ]
        )
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        peaks = np.concatenate(
            [_convolve(self.weights, batch).max(axis=1) for batch in batches]
        )
        filled = np.minimum(
            np.repeat(lengths, counts) - WINDOW_BYTES * concat_ranges(0, counts),
            WINDOW_BYTES,
        )
        weighted = _classify(self.weights, peaks)[1] * filled[:, None]
        return (
            np.add.reduceat(weighted, lengths_to_offsets(counts)[:-1])
            / lengths[:, None]
        )


def train_language_model(
    docs: DataFrame, max_documents: int = 8_000, steps: int = 800
) -> LanguageModel:
    """Learn from the `text` and `lang` of at most `max_documents` distinct rows, evenly shared among the languages.

    Rows are chosen by a hash of their text, and windows from anywhere in them, so the model does not depend on ids
    or partitioning. Rows without a language or without a letter are passed over. If none is left, the model knows
    no language. More than `MAX_LANGUAGES` labels mean that `lang` holds something else, and raise `ValueError`.
    """
    text = F.col("text")
    labelled = docs.select(
        docs["lang"].cast("string").alias("lang"), sanitize_text(docs).alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN))
    sizes = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct(text))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not sizes:
        return LanguageModel((), {})

    size = F.create_map(*(F.lit(value) for row in sizes for value in row))[
        F.col("lang")
    ]
    # About the row's place in a random order of its language, so that small languages are used up first.
    place = F.pmod(F.xxhash64(text), F.lit(1 << 40)) / (1 << 40) * size
    room = F.greatest(F.octet_length(text) - WINDOW_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.hash(text, F.lit(number)), room) + 1
        for number in range(_WINDOWS_PER_DOCUMENT)
    )
    windows = F.array(
        *(F.substring(text.cast("binary"), start, WINDOW_BYTES) for start in starts)
    )
    sample = (
        labelled.select(place.alias("place"), "lang", windows.alias("windows"))
        .filter(F.col("place") < max_documents / len(sizes))
        .distinct()
        .orderBy("place", "lang")
        .limit(max_documents)
        .collect()
    )
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    examples = _build_windows(
        [window.ljust(WINDOW_BYTES, b"\0") for row in sample for window in row.windows]
    )
    weights = (
        _fit(examples, np.repeat(labels, _WINDOWS_PER_DOCUMENT), len(languages), steps)
        if sample
        else {}
    )
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row's `doc_id`, likeliest language `lang_pred` and its probability `score`, from the text alone.

    A text that is null or has no letter is `und` with score 0, as is every text if the model knows no language.
    A long text is read whole. A tie goes to the language that is first in the alphabet. Ids are passed on as they
    are, repeated rows stay repeated, other columns are ignored, and an empty table gives an empty result.
    """

    def identify(slices: Batches) -> Batches:
        for rows in slices:
            names = np.full(len(rows), UNDETERMINED, object)
            scores = np.zeros(len(rows))
            readable = np.flatnonzero(rows["has_letter"].to_numpy(zero_copy_only=False))
            if model.languages and len(readable):
                chances = model.predict(
                    rows["text"].take(readable).cast(pa.large_binary()).to_pylist()
                )
                names[readable] = np.array(model.languages, object)[
                    chances.argmax(axis=1)
                ]
                scores[readable] = np.minimum(chances.max(axis=1), 1)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "lang_pred": names, "score": scores}
            )

    texts = select_texts(docs).withColumn(
        "has_letter", F.col("text").rlike(_LETTER_PATTERN)
    )
    return map_slices(texts, identify, "doc_id long, lang_pred string, score double")


def _build_windows(padded: list[bytes]) -> np.ndarray:
    """One window per row, with room for the widest filter to start on its last byte."""
    return np.pad(
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES),
        ((0, 0), (0, _MAX_FILTER_WIDTH - 1)),
    )


def _convolve(weights: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """The convolution, indexed by window, position and filter."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    patches = sliding_window_view(embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1)[
        :, ::_EMBEDDING_DIM
    ]
    return (
        patches.reshape(-1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM) @ weights["kernel"]
    ).reshape(len(windows), WINDOW_BYTES, -1)


def _classify(
    weights: dict[str, np.ndarray], peaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rectified features of the pooled responses, and the probabilities of the languages."""
    features = np.maximum(peaks + weights["filter_bias"], 0)
    logits = features @ weights["output"] + weights["output_bias"]
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, odds / odds.sum(axis=1, keepdims=True)


def _compute_gradients(
    weights: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy. Pooling passes a gradient only to the bytes under each filter's peak."""
    responses = _convolve(weights, windows)
    each = np.arange(len(windows))
    features, error = _classify(weights, responses.max(axis=1))
    error[each, labels] -= 1
    error /= len(windows)
    at_peaks = (error @ weights["output"].T) * (features > 0)
    peak_bytes = windows[
        each[:, None, None],
        responses.argmax(axis=1)[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
    ]
    patches = weights["embedding"][peak_bytes].reshape(*at_peaks.shape, -1)
    at_bytes = (at_peaks[:, :, None] * weights["kernel"].T).reshape(-1, _EMBEDDING_DIM)
    return {
        "embedding": np.stack(
            [np.bincount(peak_bytes.ravel(), part, 256) for part in at_bytes.T], axis=1
        ),
        "kernel": np.einsum("wfp,wf->pf", patches, at_peaks) * _KERNEL_MASK,
        "filter_bias": at_peaks.sum(axis=0),
        "output": features.T @ error,
        "output_bias": error.sum(axis=0),
    }


def _fit(
    windows: np.ndarray, labels: np.ndarray, languages: int, steps: int
) -> dict[str, np.ndarray]:
    """Adam with a falling rate. Half of the windows are cut short, as short texts and last windows are."""
    random = np.random.default_rng(0)
    filters = len(_FILTER_WIDTHS)
    initial = {
        "embedding": random.normal(0, 0.5, (256, _EMBEDDING_DIM)),
        "kernel": random.normal(0, 0.2, _KERNEL_MASK.shape) * _KERNEL_MASK,
        "filter_bias": np.zeros(filters),
        "output": random.normal(0, 0.1, (filters, languages)),
        "output_bias": np.zeros(languages),
    }
    weights = {name: value.astype(np.float32) for name, value in initial.items()}
    mean = dict.fromkeys(weights, 0.0)
    square = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        chosen = random.integers(len(windows), size=_WINDOWS_PER_BATCH)
        visible = np.arange(windows.shape[1]) < random.integers(
            4, 2 * WINDOW_BYTES, (len(chosen), 1)
        )
        rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in _compute_gradients(
            weights, windows[chosen] * visible, labels[chosen]
        ).items():
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient**2
            weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)
    return weights
