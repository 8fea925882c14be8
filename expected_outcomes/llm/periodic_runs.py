"""Passages that repeat themselves within a text: runs of words with a period.

A run is a stretch of words in which every word equals the one a period later,
several times over: stuck generators, repeated lines, pasted menus. Periods are
looked for scale by scale. At a scale, the words from each place on are hashed
as one long gram, and the smallest hash of every window of places is kept. What
lies a period later inside a run is the same text, so it keeps the same places:
two neighbouring places with equal grams are a period apart. Each such pair is a
seed that is extended word by word, as far as the period holds. Periods too
short for that are found by comparing all words with those a few places on.

Documents are independent of each other, so the search runs where they are read
and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Periods up to this one are found by direct comparison. A power of two.
SHORT_PERIOD = 8
#: Bytes of text that are searched at once, so that the arrays stay in a processor's cache.
STEP_BYTES = 1 << 19

_FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose order and equality tell nothing but whether the old ones were equal."""
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    return x


def _over_windows(least_or_most: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The least or most of every `width` neighbours; the width is a power of two."""
    step = 1
    while step < width:
        x = least_or_most(x[:-step], x[step:])
        step *= 2
    return x


def _lag_stretches(codes: np.ndarray, period: int, least: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the stretches of `least` words or more in which each word equals the one a period later."""
    same = np.flatnonzero(codes[period:] == codes[:-period])
    first = np.flatnonzero(np.diff(same, prepend=-2) != 1)
    length = np.diff(first, append=len(same)) + period
    for i in np.flatnonzero(length >= least):
        yield int(same[first[i]]), int(length[i])


def _seeds(grams: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods above half the scale, up to the scale, where window minima repeat."""
    width = scale // 2
    if len(grams) < width:
        return np.zeros(0, int), np.zeros(0, int)
    least = _over_windows(np.minimum, grams, width)
    edge = np.zeros(width - 1, np.uint64)
    # A place is a minimum of some window if the largest of its windows' minima is its own.
    at = np.flatnonzero(_over_windows(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
    at = at[np.argsort(grams[at], kind="stable")]
    apart = np.where(grams[at[1:]] == grams[at[:-1]], np.diff(at), 0)
    seeds = np.flatnonzero((apart > width) & (apart <= scale))
    order = np.lexsort((at[seeds], apart[seeds]))
    return at[seeds][order], apart[seeds][order]


def _equal_from(one: np.ndarray, other: np.ndarray) -> int:
    """How many items two arrays have in common from their start on."""
    done, step, short = 0, 64, min(len(one), len(other))
    while done < short:
        differ = np.flatnonzero(one[done:min(done + step, short)] != other[done:min(done + step, short)])
        if len(differ):
            return done + int(differ[0])
        done, step = min(done + step, short), step * 4
    return short


def _is_smallest(block: np.ndarray) -> bool:
    """Whether a block that repeats is not itself made of repeats of a smaller one."""
    n, left, factor = len(block), len(block), 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            if np.array_equal(block, np.roll(block, n // factor)):
                return False
            while left % factor == 0:
                left //= factor
        factor += 1
    return True


def find_runs(codes: np.ndarray, ends: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order.

    `codes` numbers the words of several texts; each text ends, at `ends`, with a
    number that stands nowhere else, so that no run reaches from one into another.
    """
    runs = [(start, length, period) for period in range(1, SHORT_PERIOD + 1)
            for start, length in _lag_stretches(codes, period, max(least_words, least_periods * period))]
    sizes = np.diff(ends, prepend=-1) - 1
    place, grams, span, scale = np.arange(len(codes)), _mixed(codes.astype(np.uint64) + np.uint64(1)), 1, 2 * SHORT_PERIOD
    while True:
        # Only texts that have room for enough periods of this scale are searched further.
        roomy = sizes >= least_periods * (scale // 2 + 1)
        if not roomy.any():
            break
        if not roomy.all():
            held = np.repeat(roomy, sizes + 1)
            place, grams, ends, sizes = place[held], grams[held], ends[roomy], sizes[roomy]
        while span < scale:
            # A gram that would reach over the end of the array takes in its own place, which makes it unique.
            later = np.concatenate([grams[span:], place[-span:].astype(np.uint64)])[:len(grams)]
            grams, span = _mixed(grams * np.uint64(3) + later), 2 * span
        known, until = 0, 0
        for i, period in zip(*(x.tolist() for x in _seeds(grams, scale))):
            at = int(place[i])
            if period == known and at < until:
                continue
            after = _equal_from(codes[at:], codes[at + period:])
            before = _equal_from(codes[:at][::-1], codes[:at + period][::-1])
            known, until = period, at + after
            if before + after + period >= max(least_words, least_periods * period):
                runs.append((at - before, before + after + period, period))
        scale *= 2
    return sorted({(s, n, p) for s, n, p in runs if _is_smallest(codes[s:s + p])}, key=lambda r: (r[0], r[2]))


def _collapse(texts: pa.Array, least_words: int, least_periods: int) -> pa.StructArray:
    """The runs of some texts, and the texts without what repeats."""
    lists = pc.ascii_split_whitespace(texts)
    words, offsets = lists.values, lists.offsets.to_numpy()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at either end leaves an empty word
    offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
    words = words.filter(pa.array(real))
    ends = offsets[1:] + np.arange(len(texts))
    numbers = words.dictionary_encode()
    codes = np.insert(numbers.indices.to_numpy().astype(np.int64), offsets[1:], len(numbers.dictionary) + np.arange(len(texts)))
    runs = np.array(find_runs(codes, ends, least_words, least_periods), dtype=np.int64).reshape(-1, 3)
    of = np.searchsorted(ends, runs[:, 0])
    start = runs[:, 0] - of  # among the words alone
    if len(runs):
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, start + runs[:, 2], 1)
        np.add.at(steps, start + runs[:, 1], -1)
        kept = np.cumsum(steps[:-1]) == 0
        words, offsets = words.filter(pa.array(kept)), np.concatenate([[0], np.cumsum(kept)])[offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")
    begin = np.concatenate([[0], ends[:-1] + 1])
    found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begin[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=[*_RUN])
    bounds = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, found), collapsed], ["runs", "collapsed"])


def periodic_runs(text: Column, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Column:
    """Struct of `runs`, every run's (start, length, period) in words by start and
    period, and `collapsed`, the words joined by one space without those that
    repeat what a run's first period says.

    Words are separated by ASCII white space and numbered from 0. A run has at
    least `least_words` words and `least_periods` times its period, which is its
    smallest; no neighbouring word continues it. Runs may overlap. Null and empty
    texts have no runs and collapse to an empty text. Grams are compared by 64-bit
    hashes, runs by their words.
    """
    if least_periods < 4:
        raise ValueError("shorter runs need not hold a repeated minimum at their scale")

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        steps = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([_collapse(texts.slice(a, b - a), least_words, least_periods) for a, b in zip(cuts, cuts[1:])])

    return search(text)
