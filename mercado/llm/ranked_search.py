"""Ranked lexical search: the best documents for each query text, exactly, without scoring them all.

Each term's posting list is clustered by document similarity into blocks. A block's summary
holds the greatest value that any of its documents has in each coordinate, so no document
scores above it, and a block is skipped only if its summary stays below an item's threshold.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mercado.llm.common import blocks, stored
from mercado.llm.decontaminate import words

TOP = 50
QUERY_TERMS = 50_000  # terms of items that are searched in one pass over the documents
CELLS = 1 << 23  # documents times terms that a task indexes at once
BLOCK_DOCS = 32  # documents in a block, on average
_SKETCH = 16  # numbers by which documents are compared
# Letters and digits, A-Z in lower case; all other ASCII characters part terms.
_LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Count in whole texts all terms, ``n``, and how many ``times`` each of the given ``terms`` occurs."""
    pairs = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                       ("times", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, times = [], [], []
            for text in batch.column(1):
                n, found = 0, []
                for block in blocks(text.as_py() or b""):
                    here = block.translate(_LETTERS).split()
                    n += len(here)
                    found += [i for i in map(vocabulary.get, here) if i is not None]
                ids, counts = np.unique(np.array(found, "i4"), return_counts=True)
                totals.append(n)
                terms.append(ids)
                times.append(counts)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(
                (totals, terms, times), list(pairs)[1:], strict=True))], schema=pairs)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<long>")


class Searcher:
    """Finds the ``top`` documents for each item; it gets stricter with every slice of documents that it sees.

    ``items`` holds the numbers of each item's terms, ``weights`` a weight for every term.
    """

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, top: int, block_docs: int = BLOCK_DOCS):
        self.items, self.weights, self.top, self.block_docs = items, weights, top, block_docs
        self.asked = np.zeros((len(items), len(weights)))
        for i, terms in enumerate(items):
            self.asked[i, terms] = 1
        self.axes = np.random.default_rng(7).standard_normal((len(weights), _SKETCH))
        self.found = [np.zeros((2, 0), np.int64) for _ in items]  # scores and ids, best first
        self.least = np.ones(len(items))  # the score that a document must reach

    def _lists_to_visit(self, values: np.ndarray) -> np.ndarray:
        """Which items must visit which terms' lists.

        A document that is only in the others cannot reach the threshold, even with the
        greatest value of each.
        """
        visits, most = np.zeros(self.asked.shape, bool), values.max(axis=0)
        for i, terms in enumerate(self.items):
            order = terms[np.argsort(most[terms])]
            visits[i, order[np.cumsum(most[order]) >= self.least[i]]] = True
        return visits & (most > 0)

    def _clustered(self, listed: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A posting list ordered by the most similar of some of its documents, and where blocks start."""
        if len(listed) <= self.block_docs:
            return listed, np.zeros(1, np.int64)
        nearest = (sketch[listed] @ sketch[listed[::self.block_docs]].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        return listed[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def see(self, doc_ids: np.ndarray, values: np.ndarray) -> int:
        """Search a slice of documents, given the weighted value of each term in each of them.

        Returns how many scores it took.
        """
        visits = self._lists_to_visit(values)
        sketch = values @ self.axes
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        open_docs = np.zeros((len(self.items), len(doc_ids)), bool)
        for term in np.flatnonzero(visits.any(axis=0)):
            items = np.flatnonzero(visits[:, term])
            listed, starts = self._clustered(np.flatnonzero(values[:, term]), sketch)
            columns = np.flatnonzero(self.asked[items].any(axis=0))
            summaries = np.maximum.reduceat(values[np.ix_(listed, columns)], starts, axis=0)
            kept = summaries @ self.asked[np.ix_(items, columns)].T >= self.least[items]
            open_docs[np.ix_(items, listed)] |= np.repeat(kept, np.diff(starts, append=len(listed)), axis=0).T
        for i in np.flatnonzero(open_docs.any(axis=1)):
            docs = np.flatnonzero(open_docs[i])
            scores = values[np.ix_(docs, self.items[i])].sum(axis=1).astype(np.int64)
            both = np.hstack([self.found[i], np.stack([scores, doc_ids[docs]])[:, scores >= self.least[i]]])
            self.found[i] = both[:, np.lexsort((both[1], -both[0]))[:self.top]]
            if self.found[i].shape[1] == self.top:
                self.least[i] = self.found[i][0, -1]
        return int(open_docs.sum())


def _search(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, top: int, cells: int) -> DataFrame:
    """Each task's best documents: ``item`` (its place in ``items``), ``doc_id`` and ``score``."""
    step = max(1, cells // len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(items, weights, top)
        for batch in batches:
            for start in range(0, len(batch), step):
                ids, m, terms, times = batch.slice(start, step).columns
                row = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
                values = np.zeros((len(ids), len(weights)))  # whole numbers, whose sums stay below 2^53
                values[row, term] = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 20 * m.to_numpy()[row]))
                searcher.see(ids.to_numpy(), values)
        for i, (scores, ids) in enumerate(searcher.found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)],
                                             ["item", "doc_id", "score"])

    return vectors.select("doc_id", "m", "terms", "times").mapInArrow(search, "item long, doc_id long, score long")


def _answer(docs: DataFrame, asked: list[tuple], top: int, cells: int) -> DataFrame:
    """Search for items given as pairs of the item's number and a term."""
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, term in asked}))}
    vectors = stored(term_vectors(docs, {t.encode(): i for t, i in vocabulary.items()}), "term_vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    items: list[list[int]] = [[] for _ in range(1 + max(i for i, _ in asked))]
    for i, term in asked:
        items[i].append(vocabulary[term])
    m = F.expr(f"50 + (cast(50 * n as decimal(19, 0)) * {n_docs}BD) div {max(1, n_terms)}BD")
    return _search(vectors.where("doc_id is not null").withColumn("m", m), [np.array(t, np.int64) for t in items],
                   weights, top, cells)


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, query_terms: int = QUERY_TERMS,
                   cells: int = CELLS) -> DataFrame:
    """The ``top`` highest-scoring documents for the text of each ``item_id``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; ties go to the smaller
    id, and only scores above 0 count. Terms are runs of digits, letters and non-ASCII
    characters, A-Z in lower case. Each adds its weight, which falls with the number of
    documents that hold it, times a value that rises with its occurrences and falls with the
    document's length. Rows that share an ``item_id`` are one item. Null texts have no terms;
    a document without an id counts for the weights but is not found. Without documents or
    terms the result is empty. Items are searched in blocks of about ``query_terms`` terms.
    """
    plain = F.translate(F.col("text"), string.ascii_uppercase, string.ascii_lowercase)
    terms = stored(queries.select("item_id", F.explode(words(plain)).alias("term")).distinct(), "item_terms")
    parts = max(1, -(-terms.count() // query_terms))
    names = StructType([StructField("item", LongType()), queries.schema["item_id"]])
    spark, found = docs.sparkSession, None
    for k in range(parts):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).collect()
        numbers = {item: i for i, item in enumerate(dict.fromkeys(r.item_id for r in rows))}
        answers = _answer(docs, [(numbers[r.item_id], r.term) for r in rows], top, cells) if rows else \
            spark.createDataFrame([], "item long, doc_id long, score long")
        named = answers.join(spark.createDataFrame([(i, item) for item, i in numbers.items()], names), "item").drop("item")
        found = named if found is None else found.unionByName(named)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
