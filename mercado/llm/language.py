"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams in order. A document is
given the language whose profile is closest by out-of-place distance: how far each of
the document's own most frequent n-grams stands from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.common import blocks

PROFILE_SIZE = 400
UNKNOWN = "und"
_MERGE = 1 << 18  # n-grams gathered before equal ones are added up


@cache
def _letters() -> np.ndarray:
    """The lower-case form of each code point, 0 for all that are no letters."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _grams(text: str) -> np.ndarray:
    """All n-grams of one to three characters inside words, which a blank opens and closes."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    blank = np.zeros(1, np.uint64)
    letters = np.concatenate((blank, _letters()[codes], blank))
    letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
    pairs = letters[:-1] << np.uint64(21) | letters[1:]
    triples = pairs[:-1] << np.uint64(21) | letters[2:]
    return np.concatenate((letters[letters != 0], pairs, triples[letters[1:-1] != 0]))


def _count(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up equal n-grams."""
    keys, place = np.unique(np.concatenate(grams), return_inverse=True)
    return keys, np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a whole text with their counts; none for a text without a letter."""
    found = [np.unique(grams, return_counts=True) for block in blocks(text)
             if len(grams := _grams(block)) > 1]
    if len(found) > 1:
        return _count([k for k, _ in found], [n for _, n in found])
    return found[0] if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _top(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return keys[np.lexsort((keys, -counts))[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language over all rows of ``text``, ``lang``.

    Counts are added up in each task before they are shuffled. What reaches the driver is
    ``size`` numbers for each language. Rows with a null text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[list, list]] = {}
        held: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                keys, counts = gram_counts(text.as_py())
                if len(keys):
                    grams, sums = seen.setdefault(lang := lang.as_py(), ([], []))
                    grams.append(keys)
                    sums.append(counts)
                    held[lang] = held.get(lang, 0) + len(keys)
                    if held[lang] > _MERGE:
                        merged = _count(grams, sums)
                        seen[lang], held[lang] = ([merged[0]], [merged[1]]), 0
        for lang, (grams, sums) in seen.items():
            keys, counts = _count(grams, sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])

    rows = labelled.select("text", "lang").dropna()
    totals = (rows.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= size).sort("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for a null one."""

    @F.arrow_udf("boolean")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([any(map(str.isalpha, t.as_py() or "")) for t in batch], pa.bool_())

    return of(text)


def identify(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """``lang_pred`` and ``score`` of each text, as a struct.

    The score is 1 for a text whose n-grams stand exactly as in the profile and 0 for one
    that shares none. Ties go to the first language in alphabetical order. A text that is
    null or has no letter is ``und`` with score 0, as is every text when nothing was learned.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
    places = np.full((len(known) + 1, len(langs)), size, np.int64)
    for i, lang in enumerate(langs):
        places[np.searchsorted(known, np.array(profiles[lang], np.uint64)), i] = np.arange(len(profiles[lang]))

    def closest(text: str | None) -> tuple[str, float]:
        grams = _top(*gram_counts(text or ""), size)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at[known[at] != grams] = len(known)
        found = places[at]
        away = np.where(found < size, np.abs(found - np.arange(len(grams))[:, None]), size)
        total = away.sum(axis=0)
        best = int(total.argmin())
        return langs[best], 1 - float(total[best]) / (size * len(grams))

    @F.arrow_udf("lang_pred string, score double")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [closest(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang_pred", "score"])

    return of(text)
