"""Ranked lexical search over bit-sliced Bloom signatures.

The index keeps documents in blocks of similar length. A block's signature is a table of bits
with one column per document; a term sets a few rows of its documents' columns. Rows are
stored as bitmaps over the documents, so the AND of a term's rows shows at once which documents may hold
it. A term that occurs more often in a document is also entered under higher levels, so the
rows bound its count as well.

A search adds up weighted rows. Signatures never miss a term, so the sums are upper bounds of the scores.
Documents whose bound is below the tenth best exact score found so far can't be among the best; all others
are scored exactly from their text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.common import by_length, materialize, small_side

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128])
MOST = 1_000_000  # no count of a term weighs more than this
HASHES = 4
SLICES_PER_KEY = 16
BATCH_CHARS = 4_000_000
ITEMS_PER_PASS = 500
BLOCK_DOCUMENTS = 512
INDEX = ("doc_ids array<long>, lengths array<long>, n_slices int, slices binary, "
         "terms array<binary>, documents array<long>")


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def term_hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def slice_numbers(hashes: np.ndarray, level: int, n_slices: int) -> np.ndarray:
    """The rows that a term sets at a level, for each hash; ``n_slices`` is a power of two."""
    mixed = hashes * np.uint64(2 * level + 1)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed >> np.uint64(24)) | np.uint64(1)
    return (mixed[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(n_slices)


def signature_blocks(doc_ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
    """Blocks of the given documents, one for each power of two of entries; those without terms are left out."""
    found = [terms_of(text.as_py()) for text in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    words = pa.array([t for terms in found for t in terms], pa.binary()).dictionary_encode()
    if not len(words):
        return
    codes, vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
    pairs, counts = np.unique(np.repeat(np.arange(len(found)), lengths) * len(vocabulary) + codes, return_counts=True)
    docs, terms = np.divmod(pairs, len(vocabulary))
    hashes = term_hashes(vocabulary.to_pylist())
    entries = np.searchsorted(LEVELS, counts, "right")  # a term enters at every level its count reaches
    sizes = np.bincount(docs, entries, len(found))
    classes = np.frexp(sizes)[1]
    alike = [(size_class, np.flatnonzero((classes == size_class) & (sizes > 0))) for size_class in np.unique(classes[sizes > 0])]
    for size_class, members in ((c, m[i:i + BLOCK_DOCUMENTS]) for c, m in alike for i in range(0, len(m), BLOCK_DOCUMENTS)):
        column = np.full(len(found), -1)
        column[members] = np.arange(len(members))
        here = column[docs] >= 0
        own_docs, own_terms, own_counts = column[docs[here]], terms[here], counts[here]
        n_slices = SLICES_PER_KEY << int(size_class)
        bits = np.zeros((n_slices, len(members)), bool)
        for level, least in enumerate(LEVELS):
            at = own_counts >= least
            if not at.any():
                break
            bits[slice_numbers(hashes[own_terms[at]], level, n_slices), own_docs[at, None]] = True
        present, documents = np.unique(own_terms, return_counts=True)
        yield {"doc_ids": doc_ids.take(pa.array(members)), "lengths": lengths[members], "n_slices": n_slices,
               "slices": np.packbits(bits, axis=1).tobytes(), "terms": vocabulary.take(pa.array(present)),
               "documents": documents}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Signature blocks of all whole texts, with each block's terms and the number of its documents that hold them.

    A null or empty text has no terms and is in no block. Rows that repeat or lack an id are documents of
    their own. Extra columns are left out; an empty table gives an empty index. Write the index
    once to search it often.
    """
    def run(batches):
        for batch in batches:
            for part in by_length(batch, 1, BATCH_CHARS):
                for block in signature_blocks(part.column(0), part.column(1)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block["doc_ids"]], pa.list_(pa.int64())),
                         pa.array([block["lengths"]], pa.list_(pa.int64())), pa.array([block["n_slices"]], pa.int32()),
                         pa.array([block["slices"]], pa.binary()), pa.array([block["terms"]], pa.list_(pa.binary())),
                         pa.array([block["documents"]], pa.list_(pa.int64()))],
                        ["doc_ids", "lengths", "n_slices", "slices", "terms", "documents"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, INDEX)


@dataclass
class Search:
    """A block of queries: their terms' weights and the corpus sizes that scores depend on."""

    terms: list[bytes]
    weights: np.ndarray
    items: list[Counter]  # of numbers of terms
    n_documents: int
    n_terms: int

    def damping(self, length):
        """How much a document's length damps the counts of its terms."""
        return 25 + 75 * length * self.n_documents // self.n_terms

    def score(self, item: int, counts: Counter, length: int) -> int:
        """The exact score of a document with these term counts."""
        damping = 8 * self.damping(length)
        return sum(times * int(self.weights[t]) * (1_000_000_000 * count // (1000 * count + damping))
                   for t, times in self.items[item].items() if (count := counts.get(self.terms[t], 0)))

    def bounds(self, lengths: np.ndarray, n_slices: int, slices: bytes, hashes: np.ndarray,
               weights: np.ndarray) -> np.ndarray:
        """Upper bounds of all scores in a block, as items x documents.

        ``hashes`` belong to the terms, ``weights`` is ``matrix()``. Sums stay below 2**53, so they are exact.
        """
        table = np.frombuffer(slices, np.uint8).reshape(n_slices, -1)
        damping = 8 * self.damping(lengths)
        limits = [1_000_000_000 * most // (1000 * most + damping) for most in LEVELS[1:] - 1] + [MOST]
        impact, lower = np.zeros((len(hashes), len(lengths))), 0
        open_terms = np.arange(len(hashes))
        for level, limit in enumerate(limits):
            rows = np.bitwise_and.reduce(table[slice_numbers(hashes[open_terms], level, n_slices)], axis=1)
            some = rows.any(axis=1)
            open_terms = open_terms[some]
            if not len(open_terms):
                break
            impact[open_terms] += np.unpackbits(rows[some], axis=1, count=len(lengths)) * (limit - lower)
            lower = limit
        present = impact.any(axis=1)
        return weights[:, present] @ impact[present]

    def matrix(self) -> np.ndarray:
        """Weight of each term in each item, repeats included."""
        table = np.zeros((len(self.items), len(self.terms)))
        for row, item in enumerate(self.items):
            table[row, list(item)] = [times * self.weights[t] for t, times in item.items()]
        return table


def prepare_search(index: DataFrame, texts: list[str | None]) -> Search | None:
    """Weigh the terms of ``texts`` by how many documents of the whole index hold them."""
    items = [Counter(terms_of(text)) for text in texts]
    known = sorted(set().union(*items))
    sizes = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    if not known or not sizes[0]:
        return None
    wanted = index.sparkSession.createDataFrame([(t,) for t in known], "term binary")
    held = (index.select(F.explode(F.arrays_zip("terms", "documents")).alias("held")).select("held.*")
            .join(F.broadcast(wanted), F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("documents").alias("n")))
    documents = {bytes(row.term): row.n for row in held.collect()}
    known = [t for t in known if t in documents]
    if not known:
        return None
    count = np.array([documents[t] for t in known])
    weights = np.floor(1000 * np.log((2 * sizes[0] + 2) / (2 * count + 1))).astype(np.int64)
    number = {t: i for i, t in enumerate(known)}
    items = [Counter({number[t]: n for t, n in item.items() if t in number}) for item in items]
    return Search(known, weights, items, sizes[0], sizes[1])


def possible_matches(index: DataFrame, search: Search, least: list[int], most: int | None = None) -> DataFrame:
    """(item, doc_id, bound) of documents whose bound reaches ``least`` of the item.

    With ``most``, only each task's best by bound.
    """
    shared = index.sparkSession.sparkContext.broadcast((search, np.array(least)))

    def run(batches):
        search, least = shared.value
        hashes, weights, best = term_hashes(search.terms), search.matrix(), None
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch["doc_ids"][row].values
                bounds = search.bounds(batch["lengths"][row].values.to_numpy(), batch["n_slices"][row].as_py(),
                                       batch["slices"][row].as_py(), hashes, weights)
                if most and bounds.shape[1] > most:
                    columns = np.argpartition(-bounds, most, axis=1)[:, :most]
                    items = np.repeat(np.arange(len(bounds)), most)
                    columns = columns.ravel()
                else:
                    items, columns = np.nonzero(bounds >= least[:, None])
                found = pa.table({"item": pa.array(items, pa.int32()), "doc_id": ids.take(pa.array(columns)),
                                  "bound": bounds[items, columns].astype(np.int64)})
                if not most:
                    yield from found.to_batches()
                    continue
                best = found if best is None else pa.concat_tables([best, found])
                if best.num_rows > 50 * most * len(search.items):
                    best = _best_by_item(best, most)
        if best is not None:
            yield from _best_by_item(best, most).combine_chunks().to_batches()

    return index.select("doc_ids", "lengths", "n_slices", "slices").mapInArrow(run, "item int, doc_id long, bound long")


def _best_by_item(rows: pa.Table, most: int) -> pa.Table:
    order = np.lexsort((-rows["bound"].to_numpy(), rows["item"].to_numpy()))
    items = rows["item"].to_numpy()[order]
    turn = np.arange(len(items)) - np.searchsorted(items, items)
    return rows.take(pa.array(order[turn < most]))


def exact_scores(docs: DataFrame, matches: DataFrame, search: Search) -> DataFrame:
    """(item, doc_id, score) of the matched documents, counted in their whole texts."""
    wanted = materialize(matches.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("item").alias("items")))
    shared = docs.sparkSession.sparkContext.broadcast(search)
    texts = docs.join(small_side(wanted), F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "text", "items")

    def run(batches):
        search = shared.value
        for batch in batches:
            scores = []
            for doc_id, text, items in zip(*(column.to_pylist() for column in batch.columns)):
                terms = terms_of(text)
                counts = Counter(terms)
                scores += [(item, doc_id, search.score(item, counts, len(terms))) for item in items]
            columns = list(zip(*scores)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.int64())], ["item", "doc_id", "score"])

    return texts.mapInArrow(run, "item int, doc_id long, score long").filter("score > 0")


def best(rows: DataFrame, order: Column, k: int) -> DataFrame:
    own = Window.partitionBy("item").orderBy(order.desc(), F.col("doc_id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)


def search_documents(docs: DataFrame, index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` hold doc_id and text, ``items`` item_id and text. Equal scores go to the smaller doc_id, rows
    without one last. An item without terms, or with none that a document holds, has no rows. Each distinct row of
    ``items`` is a query of its own, in blocks of 500 that each read the index.
    """
    session = docs.sparkSession
    docs, results = docs.select("doc_id", "text"), []
    rows = items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_PASS)):
        search = prepare_search(index, [row.text for row in block])
        if search is None:
            continue
        hopeful = best(possible_matches(index, search, [1] * len(block), k), F.col("bound"), k)
        first = best(exact_scores(docs, hopeful, search), F.col("score"), k)
        least = {row.item: row.score for row in first.filter(F.col("rank") == k).collect()}
        matches = possible_matches(index, search, [least.get(item, 1) for item in range(len(block))])
        names = session.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], "item int, item_id long")
        results.append(materialize(best(exact_scores(docs, matches, search), F.col("score"), k)
                                   .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")))
    found = session.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in results:
        found = found.unionByName(part)
    return found
