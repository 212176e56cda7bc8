"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths run over the bytes of a
window; the largest value of each filter goes into a softmax over languages. All windows of a
text vote. Filters see single bytes, so a filter is a table of a weight per byte and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairtext.llm.text_arrays import chunks

WINDOW = 128  # bytes
WIDTHS = (2, 3, 5)
FILTERS = 10  # of each width
STEPS = 1_500
BATCH = 256
TRAINING_DOCUMENTS = 1_000  # of each language
TRAINING_WINDOWS = 6  # of each of these documents
WINDOWS_AT_ONCE = 4_096


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: list[np.ndarray]  # of each width: place in the filter, byte, filter
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest value of every filter in every window, at least 0, and where it begins."""
        values, places = [], []
        for table, shift in zip(self.tables, self.shifts, strict=True):
            last = windows.shape[1] - len(table) + 1
            found = table[0][windows[:, :last]]
            for place in range(1, len(table)):
                found += table[place][windows[:, place : last + place]]
            places.append(found.argmax(axis=1))
            values.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0] + shift)
        return np.maximum(np.concatenate(values, axis=1), 0), np.concatenate(places, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        found = [np.zeros((0, len(self.languages)))]
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            values = np.concatenate([
                self._largest(table, windows[at : at + WINDOWS_AT_ONCE]) + shift
                for table, shift in zip(self.tables, self.shifts, strict=True)], axis=1)
            found.append(_softmax(np.maximum(values, 0) @ self.weights + self.bias))
        return np.concatenate(found)

    @staticmethod
    def _largest(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        best = None
        last = windows.shape[1] - len(table) + 1
        for at in range(0, last, 32):  # few places at a time stay in the processor's cache
            stop = min(at + 32, last)
            found = table[0][windows[:, at:stop]]
            for place in range(1, len(table)):
                found += table[place][windows[:, at + place : stop + place]]
            found = found.max(axis=1)
            best = found if best is None else np.maximum(best, found)
        return best


def _softmax(margins: np.ndarray) -> np.ndarray:
    margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return margins / margins.sum(axis=1, keepdims=True)


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of every row in windows, the last one of a row filled up with spaces; and each window's row."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    windows = np.full(counts.sum() * WINDOW, 32, np.uint8)
    firsts = (np.cumsum(counts) - counts) * WINDOW
    windows[np.repeat(firsts - offsets[:-1], sizes) + np.arange(len(data))] = data
    return windows.reshape(-1, WINDOW), rows


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Train on windows and the index of their language, by Adam on random batches."""
    random = np.random.default_rng(11)
    filters = FILTERS * len(WIDTHS)
    network = ByteNetwork(
        languages,
        [random.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        random.normal(0, 0.3, (filters, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*network.tables, *network.shifts, network.weights, network.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, STEPS + 1 if len(languages) > 1 else 1):
        chosen = random.integers(0, len(windows), BATCH)
        seen = windows[chosen]
        pooled, places = network.pooled(seen)
        error = _softmax(pooled @ network.weights + network.bias)
        error[np.arange(BATCH), labels[chosen]] -= 1
        error /= BATCH
        back = (error @ network.weights.T) * (pooled > 0)
        slopes = []
        for at, width in enumerate(WIDTHS):
            own = slice(at * FILTERS, (at + 1) * FILTERS)
            slope = np.zeros_like(network.tables[at])
            for place in range(width):  # only the largest value of a filter has a slope
                held = np.take_along_axis(seen, places[:, own] + place, axis=1)
                np.add.at(slope[place], (held, np.arange(FILTERS)), back[:, own])
            slopes.append(slope)
        slopes += [back[:, at * FILTERS : (at + 1) * FILTERS].sum(axis=0) for at in range(len(WIDTHS))]
        slopes += [pooled.T @ error, error.sum(axis=0)]
        rate = 0.02 * (1 - step / (STEPS + 1))
        for value, slope, (mean, square) in zip(values, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def learn(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", documents: int = TRAINING_DOCUMENTS) -> ByteNetwork | None:
    """Fit a network on the documents that have a language, at most `documents` of each, drawn by hash.

    Gives None if no document has a text and a language.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("language")).dropna()
    in_language = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id"))
    chosen = known.select("id", "language").withColumn("n", in_language).where(F.col("n") <= documents).select("id").distinct()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column("text")):
                found, rows = text_windows(data, offsets)
                taken = np.random.default_rng(len(data)).permutation(len(rows))
                order = taken[np.argsort(rows[taken], kind="stable")]
                place = np.arange(len(rows)) - np.searchsorted(rows, rows)
                order = order[place < TRAINING_WINDOWS]
                yield pa.record_batch([
                    batch.column("language").take(pa.array(rows[order] + first)),
                    pa.array([w.tobytes() for w in found[order]], pa.binary())], names=["language", "window"])

    table = known.join(F.broadcast(chosen), "id").select("language", "text").mapInArrow(windows, "language string, window binary").toArrow()
    if not table.num_rows:
        return None
    names = np.array(table.column("language").to_pylist())
    seen = np.frombuffer(b"".join(table.column("window").to_pylist()), np.uint8).reshape(-1, WINDOW)
    languages, labels = np.unique(names, return_inverse=True)
    order = np.lexsort((*seen.T[:16], labels))  # the same model whatever the order of the rows
    return fit(seen[order], labels[order], languages.tolist())


def language(docs: DataFrame, network: ByteNetwork | None, text: Column) -> Column:
    """Struct of `lang_pred`, the likeliest language of each text, and `score`, its mean probability.

    Texts that are null or have no letter get `und` with score 0, as do all texts without a network.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        network = sent.value
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for first, last, data, offsets in chunks(texts):
            windows, rows = text_windows(data, offsets)
            each = network.probabilities(windows)
            counts = np.maximum(np.bincount(rows, minlength=last - first), 1)
            mean = np.stack([np.bincount(rows, weights=p, minlength=last - first) for p in each.T], axis=1) / counts[:, None]
            best.append(mean.argmax(axis=1))
            score.append(np.clip(mean.max(axis=1), 0, 1))
        names = pa.array(network.languages).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], names=["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
