"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: a text's score is the sum of the weights of its hashed
features, the same for all grades, and ordered thresholds turn the score into
the probability of reaching each grade. That gives an expected grade to rank by
and tail probabilities to select by.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

#: Weights in the hashed table.
BUCKETS = 1 << 18
#: Rated texts that a fit uses at most, chosen by a hash of their ids.
RATED_ROWS = 20_000
#: A feature needs this many rated texts to get a weight.
LEAST_TEXTS = 5
#: Standard deviations by which a feature's texts must differ from chance in how many
#: of them reach some grade. Without this, what hundreds of common words say by accident
#: drowns one rare word that tells.
LEAST_DEVIATION = 5
#: Texts whose features a fitting step takes at a time, which bounds its memory.
STEP_TEXTS = 1000

_SHAPE = str.maketrans({c: "a" if c.islower() else "A" for c in map(chr, range(65, 592)) if c.isalpha()}
                       | dict.fromkeys("0123456789", "0"))


def features(text: str | None) -> np.ndarray:
    """Hashed features present in a text: its words, the common endings of
    words by shape, how often words repeat at once and how many differ."""
    words = (text or "").split()
    n = max(1, len(words))
    found = {w.strip(".,;:!?") for w in (text or "").lower().split()}
    shapes = Counter([w[-2:] for w in (text or "").translate(_SHAPE).split()])
    found.update(f"shape {k} {round(4 * v / n)}" for k, v in shapes.items() if 8 * v >= n)
    found.add(f"again {8 * sum(map(str.__eq__, words, words[1:])) // n}")
    found.add(f"distinct {8 * len(set(words)) // n}")
    crc = zlib.crc32
    return np.unique(np.fromiter((crc(w.encode()) % BUCKETS for w in found), dtype=np.int32, count=len(found)))


@dataclass
class OrdinalModel:
    """Shared weights and the ascending thresholds between grades 0, 1, ..."""
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the probability of reaching grades 1, 2, ..."""
        scores = np.array([self.weights[features(t)].sum() for t in texts], dtype=np.float64)
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def telling(flat: np.ndarray, rows: np.ndarray, grades: np.ndarray, levels: int) -> np.ndarray:
    """Whether each feature is in enough texts and tells some grade from those below it."""
    texts = np.bincount(flat, minlength=BUCKETS)
    found = np.zeros(BUCKETS, dtype=bool)
    for grade in range(1, levels):
        reached = grades >= grade
        share = reached.mean()
        off = np.abs(np.bincount(flat, reached[rows], BUCKETS) - share * texts)
        found |= off > LEAST_DEVIATION * np.sqrt(share * (1 - share) * texts)
    return found & (texts >= LEAST_TEXTS)


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, levels: int,
                penalty: float = 1e-5, steps: int = 400, rate: float = 0.2) -> OrdinalModel:
    """Maximum likelihood with an L2 penalty, by full-batch Adam. Rare features move
    as fast as common ones. Without texts the weights are zero and the grades equally
    likely."""
    even = np.log(np.arange(1, levels) / np.arange(levels - 1, 0, -1))
    weights = np.zeros(BUCKETS, dtype=np.float32)
    if not texts:
        return OrdinalModel(weights, even)
    n, flat = len(texts), np.concatenate(texts)
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(t) for t in texts])
    known = telling(flat, rows, grades, levels)
    columns, held = np.flatnonzero(known), known[flat]
    column_of = np.full(BUCKETS, -1, dtype=np.int32)
    column_of[columns] = np.arange(len(columns))
    rows, flat = rows[held], column_of[flat[held]]
    scale = LEAST_TEXTS / np.sqrt(np.maximum(1, np.bincount(flat, minlength=len(columns))))
    bounds = np.searchsorted(rows, [*range(0, n, STEP_TEXTS), n])
    parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
    # Thresholds: the first, then the logarithms of the gaps, which keeps their order.
    x = np.concatenate([np.zeros(len(columns)), even[:1], np.log(np.diff(even))])
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, gaps = x[:len(columns)], np.exp(x[len(columns) + 1:])
        cuts = np.cumsum(np.concatenate([x[len(columns):len(columns) + 1], gaps]))
        scores = sum(np.bincount(rows[p], (scale * w)[flat[p]], n) for p in parts)
        below = np.column_stack([np.zeros(n), _sigmoid(cuts - scores[:, None]), np.ones(n)])
        slope = below * (1 - below)
        at = np.arange(n)
        chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-9)
        up, down = slope[at, grades + 1] / chance, slope[at, grades] / chance
        by_cut = np.bincount(grades, -up, levels)[:-1] + np.bincount(grades, down, levels)[1:]
        tail = np.cumsum(by_cut[::-1])[::-1] / n
        pull = sum(np.bincount(flat[p], (up - down)[rows[p]], len(columns)) for p in parts)
        gradient = np.concatenate([scale * pull / n + penalty * w,
                                   tail[:1], tail[1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        x -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights[columns] = scale * x[:len(columns)]
    return OrdinalModel(weights, np.cumsum(np.concatenate([x[len(columns):len(columns) + 1],
                                                           np.exp(x[len(columns) + 1:])])))


@F.arrow_udf(ArrayType(IntegerType()))
def _hashed(texts: pa.Array) -> pa.Array:
    return pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.int32()))


def fit(docs: DataFrame, grades: DataFrame, levels: int, id_column: str = "doc_id",
        text_column: str = "text", rated_rows: int = RATED_ROWS) -> OrdinalModel:
    """Fit on the texts rated in `grades` (id, grade from 0 to levels - 1).

    At most `rated_rows` ratings are used, the first by a hash of their ids, so
    a fit repeats; their hashed features are all that reaches the driver. Null
    ids and grades are left out; of several grades for an id the lowest holds.
    """
    rated = grades.where("id is not null and grade is not null").groupBy("id").agg(F.min("grade").alias("grade"))
    rated = rated.orderBy(F.xxhash64("id"), "id").limit(rated_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The ratings are bounded by `rated_rows`, so the texts stay where they are.
    sample = texts.join(F.broadcast(rated), "id").select("id", "grade", _hashed("text").alias("found")).toArrow().combine_chunks()
    hashed = [found.values.to_numpy() for found in sample["found"]]
    order = np.lexsort((list(map(len, hashed)), sample["id"].to_numpy()))
    return fit_ordinal([hashed[i] for i in order], sample["grade"].to_numpy()[order].astype(np.int64), levels)


def reaches(text: Column, model: OrdinalModel) -> Column:
    """Array of the probabilities that a text reaches grades 1, 2, ...; their sum
    is the expected grade. Null counts as empty."""
    @F.arrow_udf("array<double>")
    def tails(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.tails(texts.to_pylist())), pa.list_(pa.float64()))

    return tails(text)
