"""Token files, manifests and lexical search against plain-Python versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm import bloom_slices, jobs, merkle, token_planes
from tradelens.session import run_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, start long, key string, item string"
ODD = [(3, "b", "en", 5, "Hello World", 1, "k", "i"), (1, "a", None, None, None, 1, "k", "i"), (2, "a", "en", 0, "", 1, "k", "i"),
       (-70, "a", "en", 3, "ÀB c", 1, "k", "i"), (9, None, "en", 3, "a\x1cb  \n 1e　x <|endoftext|>", 1, "k", "i"),
       (None, "a", "en", 4, "No Id", 1, "k", "i"), (None, "a", "en", 4, "No id either", 1, "k", "i"),
       (5, "b", "en", 4, "Twice", 1, "k", "i"), (5, "b", "en", 4, "Twice", 1, "k", "i"), (5, "b", "en", 4, "Other", 1, "k", "i")]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def as_table(spark, **tables):
    path = run_dir(spark, "tables")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("count", [0, 1, 7, 65_536, 70_001])
def test_planes_round_trip(planes, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32)
    assert (token_planes.from_planes(token_planes.to_planes(ids, planes), count) == ids).all()


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_any_range_of_a_token_file_is_readable(planes, tmp_path):
    random = np.random.default_rng(2)
    texts = [random.integers(0, 50_000, n, dtype=np.int32) for n in (0, 5, 200_000, 1, 70_000)]
    file = token_planes.TokenFileWriter(pa.OSFile(str(tmp_path / "a.ids"), "wb"), planes)
    for i, ids in enumerate(texts):
        file.add(pa.array([i]), pa.array([ids], pa.list_(pa.int32())))
    assert file.close() == (5, 270_006)
    back, all_ids = token_planes.TokenFile(pa.OSFile(str(tmp_path / "a.ids"))), np.concatenate(texts)
    for start, stop in ((0, 270_006), (4, 6), (65_535, 65_537), (131_072, 262_144), (9, 9)):
        assert (back.ids(start, stop) == all_ids[start:stop]).all()


def check_tokens(rows, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    tokenizer.encode_special_tokens = True
    start, wanted = 0, []
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in rows] == wanted


def test_words_encode_as_their_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    with open(path, encoding="utf-8") as file:
        cache = token_planes.WordCache(file.read())
    letters = [*" \n\t\r\x1c\x85\xa0ab1!'sD×é中½Ⅷ\u0300_\x00\u200b", "<|endoftext|>"]
    texts = ["".join(row) for row in np.random.default_rng(0).choice(letters, (3000, 12))]
    wanted = cache.tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):  # the second time from the cache
        assert cache.encode(texts, 9).to_pylist() == [[*e.ids, 9] for e in wanted]


def test_words_without_room_encode_alike(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), encoding="utf-8") as file:
        cache = token_planes.WordCache(file.read())
    monkeypatch.setattr(token_planes, "MAX_CHARS", 12)
    for text in ("the first words", "other words " + "x" * 50 + " the", "", "words first, other last", "the first words"):
        wanted = cache.tokenizer.encode(text, add_special_tokens=False).ids
        assert cache.encode([text, text], 9).to_pylist() == [[*wanted, 9]] * 2
        assert sum(map(len, cache.known)) <= 12 and len(cache.sizes) == len(cache.known)


def test_stored_token_ids(spark, tiny, odd_rows):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    check_tokens(jobs.store_token_ids(spark, tiny).orderBy("start").collect(), sorted(docs))
    few = [ODD[i] for i in (5, 3, 1, 2, 0, 4)]  # in the order of ids, the missing one first
    folder = as_table(spark, documents=spark.createDataFrame(few[::-1], SCHEMA))
    check_tokens(jobs.store_token_ids(spark, folder).orderBy("start").collect(), [(r[0], r[4]) for r in few])
    empty = as_table(spark, documents=odd_rows.limit(0))
    assert jobs.store_token_ids(spark, empty).count() == 0


def test_token_files_hold_repeated_ids_and_long_documents(spark):
    rows = [(1, list(range(100_000))), (1, [7]), (None, []), (4, None)]
    path = run_dir(spark, "ids")
    token_planes.write_tokens(spark.createDataFrame(rows[:3], "doc_id long, token_ids array<int>").coalesce(1), path, "bit")
    assert [(r.doc_id, r.token_ids) for r in token_planes.read_tokens(spark, path).orderBy("start", "n_tokens").collect()] \
        == rows[:2] + [(None, [])]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(rows):
    """The manifest of rows (doc_id, source, lang, n_chars, text) in plain Python."""
    leaf = lambda row: sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in row])

    def climb(nodes):
        """The top of a run of digests, and each one's siblings (left, right) on the way."""
        paths, place = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, at in enumerate(place):
                run = nodes[at // 16 * 16:at // 16 * 16 + 16]
                paths[i].append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
            nodes, place = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [at // 16 for at in place]
        return nodes[0], paths

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    parts = [sorted((r for r in rows if r[1] == s), key=order) for s in sources]
    trees = [climb([leaf(r) for r in part]) for part in parts]
    root, upper = climb([top for top, _ in trees])
    wanted = []
    for part, (subroot, paths), above in zip(parts, trees, upper):
        for row, path in zip(part, paths):
            path, folded = path + above, leaf(row)
            if row[0] is not None and row[4] and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                folded = leaf((*row[:4], re.sub("[A-Z]", lambda m: m[0].lower(), row[4])))
            for left, right in path:
                folded = sha(left, folded, right)
            wanted.append((row[0], leaf(row), subroot, root, sha(*[a + b for a, b in path]), folded, folded == root))
    return wanted


def test_manifest_against_python(spark, tiny, odd_rows):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    shown = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select(*columns)
    hot = docs.withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.lit("é")).when(F.col("doc_id") % 2 > 0, F.col("source")))
    one = odd_rows.select(*columns).filter("source = 'b'")
    for table in (docs, hot, odd_rows.select(*columns), one, one.limit(1)):
        folder = as_table(spark, documents=table)
        got = jobs.prove_documents(spark, folder).select(*shown).collect()
        assert sorted(map(tuple, got), key=key) == sorted(plain_proofs([tuple(r) for r in table.collect()]), key=key)
    assert jobs.prove_documents(spark, as_table(spark, documents=odd_rows.limit(0))).count() == 0


def plain_ranking(docs, items, k=10):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(i, Counter(terms(text))) for i, text in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    n, total, held = len(bags), sum(sum(bag.values()) for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    wanted = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 100 - 75 + 75 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if t in bag)
            scores += [(-score, i is None, i or 0, i)] if score > 0 else []
        wanted += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return wanted


def test_ranking_against_python(spark, tiny, odd_rows):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tiny}/benchmark.parquet")
    got = jobs.rank_documents(spark, tiny).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in got] == sorted(plain_ranking(docs.collect(), items.select("item_id", "text").collect()))
    asked = spark.createDataFrame([(1, "hello TWICE no id"), (2, None), (3, "nowhere"), (4, "àb ÀB c c 1e"), (5, "")],
                                  "item_id long, text string")
    folder = as_table(spark, documents=odd_rows, benchmark=asked)
    got = jobs.rank_documents(spark, folder).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in got] == plain_ranking([(r[0], r[4]) for r in ODD], asked.collect())
    none = as_table(spark, documents=odd_rows.limit(0), benchmark=asked)
    assert jobs.rank_documents(spark, none).count() == 0


def test_bounds_are_never_below_scores():
    random = np.random.default_rng(7)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(random.choice(words, n)) for n in random.integers(1, 3000, 60)]
    bags = [Counter(bloom_slices.terms_of(t)) for t in texts]
    terms = [w.encode() for w in words[:50]]
    search = bloom_slices.Search(terms, np.arange(1, 51), [Counter({i: 1 + i % 2 for i in range(j, 50, 7)}) for j in range(7)],
                                 len(texts), sum(map(len, map(bloom_slices.terms_of, texts))))
    exact_sum = bound_sum = 0
    for block in bloom_slices.signature_blocks(pa.array(range(60)), pa.array(texts)):
        bounds = search.bounds(block["lengths"], block["n_slices"], block["slices"], bloom_slices.term_hashes(terms), search.matrix())
        for column, doc in enumerate(block["doc_ids"].to_pylist()):
            for item in range(7):
                exact = search.score(item, bags[doc], sum(bags[doc].values()))
                assert exact <= bounds[item, column]
                exact_sum, bound_sum = exact_sum + exact, bound_sum + bounds[item, column]
    assert bound_sum < 1.3 * exact_sum
