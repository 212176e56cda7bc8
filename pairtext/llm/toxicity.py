"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a vector per term; the product of two
vectors is the weight of both terms in one text. So it can tell an insult that goes with a
mention of a group from either alone, which a sum of term weights cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtext.llm.text_arrays import chunks, lowered, span_hashes, word_spans

TERM_BITS = 20
STEM_BYTES = 5  # besides whole words, their first bytes are terms, which inflected words share
TERMS_KEPT = 4_096
FEWEST_DOCUMENTS = 3  # that a term must occur in to be learned
LEAST_CHI_SQUARED = 20.0
LEAST_PAIR_RATIO = 40.0  # log-likelihood ratio; higher than for single terms, as there are far more pairs
FACTORS = 8
STEPS = 400
TRAINING_ROWS = 20_000
PAIR_ROWS = 2_000  # training documents in which pairs are looked for; the work grows with the square of their terms


def text_terms(data: np.ndarray, offsets: np.ndarray, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each row as pairs of row and term, in row order.

    With a `table`, terms are replaced by their entry in it, and those without one, -1, left out.
    """
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = lowered(data)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    whole = span_hashes(data, np.tile(starts, 2), np.concatenate([ends, np.minimum(ends, starts + STEM_BYTES)]))
    whole[len(starts):] ^= np.uint64(1 << 63)  # a stem differs from the same letters as a word
    terms, rows = (whole >> np.uint64(64 - TERM_BITS)).astype(np.int64), np.tile(rows, 2)
    if table is not None:
        terms = table[terms]
        rows, terms = rows[terms >= 0], terms[terms >= 0]
    pairs = np.unique(rows << TERM_BITS | terms)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass
class FactorizationMachine:
    """Logistic model with a weight for every term and for every two terms of a text."""

    table: np.ndarray  # index of each hashed term, -1 where it is not used
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        linear = np.bincount(rows, weights=self.weights[terms], minlength=count)
        both = np.zeros(count)
        for factor in self.factors.T:
            of_term = factor[terms]
            both += np.bincount(rows, weights=of_term, minlength=count) ** 2
            both -= np.bincount(rows, weights=of_term**2, minlength=count)
        return self.bias + linear + both / 2

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = [np.zeros(0)]
        for first, last, data, offsets in chunks(texts):
            rows, terms = text_terms(data, offsets, self.table)
            found.append(1 / (1 + np.exp(-np.clip(self.margins(rows, terms, last - first), -30, 30))))
        return np.concatenate(found)


def paired_terms(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Terms that say something about the label only together with another term.

    Among the documents with either term, the other must go with the label or its absence.
    Pairs of document and term come in document order. At most `PAIR_ROWS` documents, drawn at
    random, are searched.
    """
    if len(labels) > PAIR_ROWS:
        used = np.sort(np.random.default_rng(5).permutation(len(labels))[:PAIR_ROWS])
        renumbered = np.full(len(labels), -1, np.int64)
        renumbered[used] = np.arange(PAIR_ROWS)
        rows, labels = renumbered[rows], labels[used]
        rows, terms = rows[rows >= 0], terms[rows >= 0]
    held = np.bincount(terms, minlength=1 << TERM_BITS)
    # In fewer documents no pair can reach the least ratio, whatever the labels.
    common = np.flatnonzero(held >= LEAST_PAIR_RATIO / (2 * np.log(2)))
    place = np.full(len(held), -1, np.int64)
    place[common] = np.arange(len(common))
    rows, terms = rows[place[terms] >= 0], place[terms[place[terms] >= 0]]
    begins = np.searchsorted(rows, np.arange(len(labels) + 1))
    documents = np.split(rows[np.argsort(terms, kind="stable")], np.cumsum(held[common])[:-1])
    numbers = np.arange(len(labels) + 1)
    n_log_n = numbers * np.log(np.maximum(numbers, 1))

    telling = [np.zeros(0, np.int64)]
    for term in range(len(common)):
        inside = documents[term]
        sizes = begins[inside + 1] - begins[inside]
        places = np.arange(sizes.sum()) + np.repeat(begins[inside] - np.cumsum(sizes) + sizes, sizes)
        others = terms[places]
        both = np.bincount(others, minlength=len(common))
        bad = np.bincount(others[labels[rows[places]] > 0], minlength=len(common))
        count, toxic = len(inside), int((labels[inside] > 0).sum())
        cells = n_log_n[bad] + n_log_n[both - bad] + n_log_n[toxic - bad] + n_log_n[count - both - toxic + bad]
        sums = n_log_n[both] + n_log_n[count - both] + n_log_n[toxic] + n_log_n[count - toxic]
        ratio = 2 * (cells - sums + n_log_n[count])
        telling.append(term * len(common) + np.flatnonzero(ratio >= LEAST_PAIR_RATIO))
    pairs = np.concatenate(telling)
    first, second = np.divmod(pairs, max(len(common), 1))
    return common[np.unique(first[np.isin(second * len(common) + first, pairs)])]


def fit(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, factors: int = FACTORS) -> FactorizationMachine:
    """Learn from pairs of document and term, in document order.

    The terms used are those that go with a label, by a chi-squared test, and those that do so
    together with another term. Without both labels the model gives the share of label 1 for
    every text. Without `factors` it is a linear model.
    """
    count, toxic = len(labels), labels.sum()
    share = (toxic + 0.5) / (count + 1)
    table = np.full(1 << TERM_BITS, -1, np.int64)
    bias = float(np.log(share / (1 - share)))
    machine = FactorizationMachine(table, bias, np.zeros(0), np.zeros((0, factors)))
    if not 0 < toxic < count:
        return machine
    held = np.bincount(terms, minlength=len(table)).astype(float)
    bad = np.bincount(terms, weights=labels[rows], minlength=len(table))
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = (bad * count - held * toxic) ** 2 * count / (held * toxic * (count - held) * (count - toxic))
    surprise[(held < FEWEST_DOCUMENTS) | ~np.isfinite(surprise)] = 0
    chosen = np.argsort(-surprise, kind="stable")[:TERMS_KEPT]
    chosen = np.union1d(chosen[surprise[chosen] > LEAST_CHI_SQUARED], paired_terms(rows, terms, labels))
    table[chosen] = np.arange(len(chosen))
    rows, terms = rows[table[terms] >= 0], table[terms[table[terms] >= 0]]

    random = np.random.default_rng(3)
    values = [np.array([bias]), np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), factors))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, STEPS + 1):
        machine.bias, machine.weights, machine.factors = float(values[0][0]), values[1], values[2]
        error = (1 / (1 + np.exp(-np.clip(machine.margins(rows, terms, count), -30, 30))) - labels) / count
        slope = np.zeros_like(values[2])
        for at in range(factors):
            of_term = values[2][terms, at]
            others = np.bincount(rows, weights=of_term, minlength=count)[rows] - of_term
            slope[:, at] = np.bincount(terms, weights=error[rows] * others, minlength=len(chosen))
        slopes = [np.array([error.sum()]), np.bincount(terms, weights=error[rows], minlength=len(chosen)) + 1e-6 * values[1], slope + 1e-5 * values[2]]
        for value, slope, (mean, square) in zip(values, slopes, moments, strict=True):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    machine.bias, machine.weights, machine.factors = float(values[0][0]), values[1], values[2]
    return machine


def learn(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", training_rows: int = TRAINING_ROWS,
) -> FactorizationMachine:
    """Fit a machine on labelled documents, at most `training_rows` of them, drawn by hash.

    `labels` has the ids of documents and labels 0 or 1; rows with a null are not used.
    """
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                rows, found = text_terms(data, offsets)
                begins = np.searchsorted(rows, np.arange(last - first + 1))
                yield pa.record_batch([
                    batch.column("label").slice(first, last - first),
                    pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found.astype(np.int32))),
                ], names=["label", "terms"])

    chosen = chosen.withColumn("label", F.col("label").cast("double"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(terms, "label double, terms array<int>")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("label", pa.float64()), ("terms", pa.list_(pa.int32()))]))
        terms = table.column("terms").combine_chunks()
        terms = terms.chunk(0) if isinstance(terms, pa.ChunkedArray) else terms
        owners = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
        machine = fit(owners, terms.flatten().to_numpy().astype(np.int64), table.column("label").to_numpy())
        used = np.flatnonzero(machine.table >= 0)
        order = machine.table[used]
        yield pa.record_batch([
            pa.array([*used.tolist(), -1]), pa.array([*machine.weights[order].tolist(), machine.bias]),
            pa.array([*machine.factors[order].tolist(), [0.0] * FACTORS], pa.list_(pa.float64())),
        ], names=["term", "weight", "factors"])

    # The bounded sample is fitted in one task, so the Spark driver only gets the weights.
    fitted = rows.repartition(1).mapInArrow(train, "term long, weight double, factors array<double>").collect()
    bias = [row.weight for row in fitted if row.term < 0]
    fitted = [row for row in fitted if row.term >= 0]
    table = np.full(1 << TERM_BITS, -1, np.int64)
    table[[row.term for row in fitted]] = np.arange(len(fitted))
    factors = np.array([row.factors for row in fitted]).reshape(-1, FACTORS)
    return FactorizationMachine(table, bias[0] if bias else 0.0, np.array([row.weight for row in fitted]), factors)


def toxicity(docs: DataFrame, machine: FactorizationMachine, text: Column) -> Column:
    """Score of each text from 0 to 1; higher is likelier toxic. A null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts), pa.float64())

    return score(text)
