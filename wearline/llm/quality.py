"""Text quality scores: random Fourier features over document statistics, ridge regression, isotonic calibration.

Every text becomes a few statistics: how long it is, which signs it is made of, how much of it repeats.  Random
Fourier features of these approximate a Gaussian kernel, so a linear fit learns curved boundaries.  Partitions sum
their normal equations, and one small system is solved.  Labelled rows that took no part in it then calibrate the
raw score to a probability that never falls as the score grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wearline.llm.storage import stored
from wearline.llm.words import LETTERS_DIGITS, word_tables

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _STOP, _SIGN, _WIDE = range(8)
_KIND = np.full(256, _SIGN)
for _kind, _values in ((_LOWER, range(97, 123)), (_UPPER, range(65, 91)), (_DIGIT, range(48, 58)), (_SPACE, (9, 32)), (_LINE, (10, 13)),
                       (_STOP, b",.;:?'\""), (_WIDE, range(128, 256))):
    _KIND[list(_values)] = _kind
STATISTICS = 15


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: lengths, shares of kinds of bytes, and shares of repeated words, word triples and neighbours."""
    parts = [np.zeros((0, STATISTICS))]
    for _, table in word_tables(texts):
        size, words = np.diff(table.offsets), table.counts
        row = np.repeat(np.arange(len(size)), size)
        shares = np.bincount(row * 8 + _KIND[table.data], minlength=8 * len(size)).reshape(-1, 8) / np.maximum(size, 1)[:, None]
        per_word = lambda x: np.bincount(np.repeat(np.arange(len(words)), words), x, len(words)) / np.maximum(words, 1)
        same = np.append(False, table.hashes[1:] == table.hashes[:-1])[: len(table.start)]
        bare = ~LETTERS_DIGITS[table.data[table.start]] & ~((table.data[table.start] >= 65) & (table.data[table.start] <= 90))
        triples, _ = table.window_hashes(3)
        distinct = np.zeros((len(words), 2))
        for i, (at, n) in enumerate(zip(table.row_start.tolist(), words.tolist())):
            if n:
                distinct[i] = len(np.unique(table.hashes[at : at + n])) / n, len(np.unique(triples[at : at + n - 2])) / (n - 2) if n > 2 else 1
        parts.append(np.column_stack([np.log1p(size), np.log1p(words), np.log1p(size / np.maximum(words, 1)), shares, distinct, per_word(same), per_word(bare)]))
    return np.concatenate(parts)


def statistics(text: str) -> Column:
    @F.arrow_udf(ArrayType(DoubleType()))
    def columns(texts: pa.Array) -> pa.Array:
        found = text_statistics(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * STATISTICS), pa.array(found.ravel()))
    return columns(text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer: scaling of the statistics, random waves, their weights, and calibration points."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, found: np.ndarray) -> np.ndarray:
        near = np.clip((found - self.center) / self.scale, -4, 4)  # no text is farther from all others than the waves tell
        waves = np.cos(near @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(found))])

    def raw_scores(self, found: np.ndarray) -> np.ndarray:
        return self.features(found) @ self.weights

    def scores(self, found: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(found), self.raw, self.calibrated)

    def score(self, found: str | Column) -> Column:
        model = self

        @F.arrow_udf("double")
        def scored(rows: pa.Array) -> pa.Array:
            return pa.array(model.scores(_matrix(rows)))
        return scored(found)


def never_falling(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted least-squares fit that never falls, by pooling neighbours that do."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of z z' and z y over all rows (columns found, label), added up within partitions first."""
    size = len(model.phases) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                z = model.features(_matrix(batch["found"]))
                total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    sums = rows.mapInArrow(partial, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * (size + 1))
    total[sums["at"]] = sums["value"]
    total = total.reshape(size, size + 1)
    return total[:, :-1], total[:, -1]


def fit_quality(labelled: DataFrame, *, max_rows: int = 100_000, features: int = 200, width: float = 4.0, ridge: float = 1e-3, bins: int = 100) -> QualityModel:
    """Fit on rows of columns key, found (statistics) and label (0 or 1).

    At most about `max_rows` rows are used, chosen by a hash of their key; a fourth of them calibrates.  Rows
    with a null label are left out.  Without any labelled rows every score is 0.5; with labels of one kind only,
    every score is that label.
    """
    labelled = labelled.where("label is not null and found is not null")
    rows = labelled.count()
    turn = F.pmod(F.xxhash64("key"), F.lit(1_000_000))
    labelled = stored(labelled.where(turn < F.lit(1_000_000 * max_rows // max(rows, 1))).select((turn % 4 == 0).alias("calibrates"), "found", F.col("label").cast("double").alias("label")))
    if not rows:
        center, scale = np.zeros(STATISTICS), np.ones(STATISTICS)
    else:
        spread = labelled.agg(*[f(F.col("found")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
        center, scale = np.array([x or 0.0 for x in spread[:STATISTICS]]), np.array([x or 1.0 for x in spread[STATISTICS:]])
    random = np.random.default_rng(7)
    waves, phases = random.normal(0, 1 / width, (STATISTICS, features)), random.uniform(0, 2 * np.pi, features)
    model = QualityModel(center, scale, waves, phases, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    if not rows:
        return model
    squares, products = _normal_equations(labelled.where("not calibrates"), model)
    count = max(squares[-1, -1], 1)
    weights = np.linalg.solve(squares / count + ridge * np.eye(features + 1), products / count)
    model = QualityModel(center, scale, waves, phases, weights, np.zeros(1), np.full(1, 0.5))

    @F.arrow_udf("double")
    def raw(rows: pa.Array) -> pa.Array:
        return pa.array(model.raw_scores(_matrix(rows)))

    points = labelled.select(F.least(F.greatest(raw("found"), F.lit(-0.5)), F.lit(1.5)).alias("raw"), "label", F.expr("if(calibrates, 1.0D, 0.0D)").alias("weight")) \
        .groupBy(F.floor(F.col("raw") * bins).alias("bin")).agg(F.avg("raw").alias("raw"), F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n")) \
        .where("n > 0").orderBy("bin").toPandas()  # at most two bins a hundredth
    if len(points):
        rate = never_falling((points["good"] / points["n"]).to_numpy(), points["n"].to_numpy())
        model = QualityModel(center, scale, waves, phases, weights, points["raw"].to_numpy(), rate)
    return model


def held_out(doc: str) -> Column:
    """The quarter of documents whose labels no model learns from."""
    return F.crc32(F.col(doc).cast("string").cast("binary")) % 4 == 2


def learned_quality(documents: DataFrame, labels: DataFrame, *, doc: str = "doc_id", text: str = "text", label: str = "quality") -> tuple[DataFrame, QualityModel]:
    """The statistics of all documents (columns key, found), written once, and a model of those with a label that isn't held out."""
    found = stored(documents.select(F.col(doc).alias("key"), statistics(text).alias("found")))
    known = labels.select(F.col(doc).alias("key"), F.col(label).alias("label")).where(~held_out("key"))
    return found, fit_quality(found.join(known, "key"))


def quality_scores(documents: DataFrame, labels: DataFrame, *, doc: str = "doc_id", threshold: float = 0.7, **columns) -> DataFrame:
    """Per row: id, held_out, score from 0 to 1 and predicted (1 from `threshold` on), by a model fitted on the other labels.

    Null and empty texts have statistics of 0 and are scored like all others.  Repeated rows get equal scores.
    """
    found, model = learned_quality(documents, labels, doc=doc, **columns)
    return found.select(F.col("key").alias(doc), held_out("key").alias("held_out"), model.score("found").alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, as its labels mark it."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def good_documents(documents: DataFrame, labels: DataFrame, *, text: str = "text", threshold: float = 0.7, **columns) -> DataFrame:
    """The documents that the classifier doesn't reject, with all columns as they were."""
    _, model = learned_quality(documents, labels, text=text, **columns)
    return documents.where(model.score(statistics(text)) >= threshold)
