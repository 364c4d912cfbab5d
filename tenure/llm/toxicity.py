"""Toxicity of texts by a factorization machine over hashed terms.

Each term has a weight and a short vector. The score of a text adds up the weights
of its distinct terms and the inner products of all pairs of their vectors. So
it also learns pairs, such as an insult next to the mention of a group, that say
more together than each alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.language import held_out
from tenure.llm.shingles import word_hashes
from tenure.llm.tables import portions, read_table

ROWS_PER_LABEL = 5000
FACTORS = 4
LEAST_DOCUMENTS = 5
LEAST_DEVIATIONS = 4.0
PORTION_BYTES = 1 << 20

SEPARATES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def document_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, lower-cased runs of letters and digits, and the text of each."""
    hashes, firsts = word_hashes([(t or "").lower().encode() for t in texts], SEPARATES)
    return hashes.view(np.int64), np.repeat(np.arange(len(texts)), np.diff(firsts))


def sums(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Column sums of the rows of ``values`` with the same ``at``."""
    return np.stack([np.bincount(at, column, minlength=size) for column in values.T], axis=1)


@dataclass
class FactorizationMachine:
    """``terms`` are the sorted hashes it knows; all others count for nothing."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each distinct known term of each text, and its text."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = self.terms[place] == hashes
        both = np.unique(doc[hit] * len(self.terms) + place[hit])
        return both % len(self.terms), both // len(self.terms)

    def margins(self, place: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the summed vectors of its terms."""
        total = sums(self.factors[place], doc, size)
        own = self.weights - (self.factors**2).sum(axis=1) / 2
        return self.bias + np.bincount(doc, own[place], minlength=size) + (total**2).sum(axis=1) / 2, total

    def scores(self, texts: list[str | None]) -> np.ndarray:
        place, doc = self.known(*document_terms(texts))
        return logistic(self.margins(place, doc, len(texts))[0])

    def fit(self, place: np.ndarray, doc: np.ndarray, labels: np.ndarray, steps: int = 100) -> None:
        """Minimizes the log-loss with a small penalty on all weights, by Adam over all rows at once."""
        size, penalty, rate = len(self.terms), 1.0, 0.1
        bias = np.array([self.bias])
        values = [bias, self.weights, self.factors]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            margins, total = self.margins(place, doc, len(labels))
            error = logistic(margins) - labels
            of_terms = np.bincount(place, error[doc], minlength=size)
            to_factors = sums(error[doc, None] * total[doc], place, size) + (penalty - of_terms[:, None]) * self.factors
            gradients = [error.sum(keepdims=True), of_terms + penalty * self.weights, to_factors]
            for v, g, m, s in zip(values, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
            self.bias = float(bias[0])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the terms whose texts have other labels than chance would give them."""
    every, place = np.unique(np.concatenate(terms), return_inverse=True)
    toxic = np.bincount(place, np.repeat(labels, [len(t) for t in terms]), minlength=len(every))
    count, share = np.bincount(place, minlength=len(every)), labels.mean()
    far = np.abs(toxic - share * count) >= LEAST_DEVIATIONS * np.sqrt(count * share * (1 - share))
    return every[far & (count >= LEAST_DOCUMENTS)]


def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, PORTION_BYTES):
        hashes, doc = document_terms(batch["text"].to_pylist())
        each = np.split(hashes, np.searchsorted(doc, np.arange(1, batch.num_rows)))
        found = pa.array([np.unique(x) for x in each[: batch.num_rows]], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], found], names=["doc_id", "toxic", "terms"])


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> FactorizationMachine:
    """A machine fitted to the texts of ``docs`` whose doc_id has a label.

    Of each label about ``rows_per_label`` documents are used, those with the
    smallest hashes of their ids; the bias is then set right for the shares that
    the labels have among all. Without texts of both labels it scores by that share alone.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)")
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = {label: min(1.0, rows_per_label / n) for label, n in counts.items()}
    bound = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    # At most about two times rows_per_label rows, so they are sent to the documents.
    chosen = F.broadcast(usable.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) <= bound))
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    found = texts.mapInArrow(distinct_terms, "doc_id long, toxic int, terms array<long>")
    rows = found.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("terms").alias("terms")).toArrow().sort_by("doc_id")

    given = rows["toxic"].to_numpy().astype(float)
    none = np.empty(0, np.int64)
    odds = math.log(max(counts.get(1, 0), 1e-6) / max(counts.get(0, 0), 1e-6)) if counts else -math.inf
    if len(set(given)) < 2:
        return FactorizationMachine(none, odds, none.astype(float), np.zeros((0, FACTORS)))
    terms = [x.values.to_numpy() for x in rows["terms"]]
    known = telling_terms(terms, given)
    factors = np.random.default_rng(21).normal(0, 0.05, (len(known), FACTORS))
    machine = FactorizationMachine(known, 0.0, np.zeros(len(known)), factors)
    place, doc = machine.known(np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(t) for t in terms]))
    machine.fit(place, doc, given)
    machine.bias += math.log(share[0] / share[1])
    return machine


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, how likely each text is toxic, and ``predicted``, 1 from one half on.

    ``labels`` has doc_id and toxic (0, 1); other values and ids that ``docs``
    does not have are ignored, and an id with both labels is toxic. Only the
    text decides, all of it; null is scored like an empty text. Without labels all
    scores are next to 0. Columns named score and predicted are replaced, repeated
    rows stay, and an empty table gives an empty result.
    """
    docs = docs.drop("score", "predicted")
    machine = train(docs, labels)

    @F.arrow_udf("double")
    def scored(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            found = [machine.scores(part["text"].to_pylist()) for part in portions(iter([batch]), PORTION_BYTES)]
            yield pa.array(np.concatenate(found) if found else np.empty(0))

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the table of documents, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    found = score_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return found.select("doc_id", "held_out", "score", "predicted")
