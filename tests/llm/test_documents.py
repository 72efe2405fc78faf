"""Document operators against plain-Python versions, on small made-up rows with odd cases."""

import base64
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tradelens.llm import (byte_bpe, cover_tree, disclosure, exact_dedup, jobs, language_id, line_dedup, mixing,
                           near_dedup, sharding, toxicity)
from tradelens.llm.common import materialize
from tradelens.llm.components import link_components
from tradelens.llm.cuckoo import CuckooFilter, LiveIndex, Overflow, filled_filter

LONG = "".join(f"word{i} " for i in range(200))
ROWS = [(1, LONG + "one end", "en", "a"), (2, LONG + "other end", "en", "a"), (3, LONG + "one end", "fr", None),
        (4, None, None, "b"), (5, "", "en", "b"), (6, "A shared line here\nown", "en", "b"),
        (7, " a SHARED line here \r\nmore\n", "en", "a"), (8, "two words", None, "c"), (8, "two words", None, "c"),
        (9, "é\U0001f642 café " * 500, "fr", "c"), (10, "12 34 !!", "en", "c")]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_cuckoo_filter_grows_and_forgets():
    keys = np.random.default_rng(0).integers(0, 2**62, 5000)
    ones = np.ones(len(keys), dtype=int)
    with pytest.raises(Overflow):
        CuckooFilter(500).add(keys, ones)
    full = filled_filter(keys, ones)
    assert full.contains(keys).all()
    full.remove(keys[:2000], ones[:2000])
    assert full.contains(keys[2000:]).all() and not full.contains(keys[:2000]).any()


def test_exact_duplicates(docs, none):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.exact_duplicates(LiveIndex.build(exact_dedup.digest_references(docs))).collect()}
    assert got == {(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 5, 2, False), (5, 5, 2, True),
                   (6, 6, 1, True), (7, 7, 1, True), (8, 8, 2, True), (9, 9, 1, True), (10, 10, 1, True)}
    assert exact_dedup.exact_duplicates(LiveIndex.build(exact_dedup.digest_references(none))).count() == 0


def test_dropped_lines_come_back(spark, docs):
    index = LiveIndex.build(line_dedup.line_references(docs.filter("doc_id != 7")))
    index = index.add(line_dedup.line_references(docs.filter("doc_id = 7")))
    text = lambda i: line_dedup.drop_shared_lines(docs.filter("doc_id = 7"), i).first()
    assert (text(index).text, text(index).n_lines, text(index).n_dropped) == ("more\n", 3, 1)
    without = index.remove(spark.createDataFrame([(6,)], "doc_id long"))
    assert text(without).text == ROWS[6][1]
    null = line_dedup.drop_shared_lines(docs.filter("doc_id = 4"), index).first()
    assert (null.text, null.n_lines, null.n_dropped) == ("", 1, 0)


def test_near_duplicates(docs, none):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(docs, percent=80).collect()}
    alone = {(i, i, True) for i in (1, 4, 5, 6, 7, 8, 9, 10)}
    assert got == alone | {(2, 1, False), (3, 1, False)}
    assert near_dedup.near_duplicate_groups(none).count() == 0


def test_near_duplicates_with_missing_and_shared_ids(spark):
    rows = [(None, LONG + "one end"), (5, LONG + "other end")]
    for i in range(10, 30, 2):
        text = "".join(f"text{i}word{k} " for k in range(200))
        rows += [(i, text + "one end"), (i, LONG[::-1] + f"shared {i}"), (i + 1, text + "other end")]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.component_id) for r in got}
    assert found == {(None, 5), (5, 5)} | {(i, c) for i in range(10, 30, 2) for c in (i, 10)} | {(i + 1, i) for i in range(10, 30, 2)}


def test_near_duplicates_of_one_template_against_all_pairs(spark):
    # Made-up texts: one template with a few to many changed words, so only some pairs are alike.
    random, rows, sets = np.random.default_rng(5), [], []
    for i in range(150):
        words = [f"w{j}" for j in range(150)]
        for j in random.integers(0, 150, 1 + i % 6):
            words[j] = f"own{i}x{j}"
        rows.append((i, " ".join(words)))
        sets.append({tuple(words[j:j + 5]) for j in range(146)})
    root = list(range(150))
    for _ in root:  # spread the smallest id along the links until nothing changes
        step = [min(root[b] for b in range(150) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
                for a in range(150)]
        if step == root:
            break
        root = step
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root)) and 1 < len(set(root)) < 150


def test_components_of_a_chain(spark, monkeypatch):
    node = lambda i: bytes([i // 256, i % 256])
    links = spark.createDataFrame([(node(i), node(i + 1)) for i in range(300) if i != 150], "a binary, b binary")
    for most in (1000, 20):
        monkeypatch.setattr("tradelens.llm.components.TASK_LINKS", most)
        roots = {bytes(r.node): bytes(r.root) for r in link_components(links).collect()}
        assert len(roots) == 301 and len(set(roots.values())) == 2 and roots[node(0)] == roots[node(150)]


def test_shards(docs, none):
    many = docs.crossJoin(docs.sparkSession.range(200)).withColumn("doc_id", F.col("doc_id") * 1000 + F.col("id"))
    rows = sharding.assign_shards(many, shards=4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 2200 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (rows["text_crc32"] == [zlib.crc32((t or "").encode()) for t in rows["text"]]).all()
    assert sharding.assign_shards(none).count() == 0


def test_mix_meets_targets(docs, none):
    rows = mixing.mix_sources(docs).toPandas()
    assert (rows["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in rows["text"]]).all()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    for _, part in rows.groupby("source", dropna=False):
        assert part["size"].sum() == part["source_size"].iloc[0]
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 1
    assert abs(rows.drop_duplicates("source")["target"].sum() - rows["size"].sum()) < 1e-6
    mixed = mixing.mixed_documents(docs).groupBy("doc_id", "text").count().toPandas()
    texts = {row[:2] for row in ROWS}
    assert all((r.doc_id, r.text) in texts for r in mixed.itertuples())  # documents stay whole
    want = rows[rows["size"] > 0].assign(n=lambda r: (r["taken"] / r["size"] + 0.5).astype(int)).groupby("doc_id")["n"].sum()
    assert mixed.set_index("doc_id")["count"].to_dict() == want[want > 0].to_dict()
    assert mixing.mix_sources(none).count() == 0


OWN = {"rest": 1, "passes": 2, "order": 3, "offset": 4, "first": 5, "size": 6, "score": 7, "edge": 8, "label": 9}


def test_columns_of_the_table_keep_their_values(docs):
    more = docs.select("*", *[F.lit(value).alias(name) for name, value in OWN.items()])
    for result in (mixing.mixed_documents(more), mixing.mix_sources(more).drop("size"), sharding.assign_shards(more)):
        for row in result.collect():
            assert all(row[name] == value for name, value in OWN.items() if name != "size" and name in result.columns)
    assert {r["size"] for r in mixing.mixed_documents(more).collect()} == {6}


def test_encoding_equals_tiktoken(docs):
    path = jobs.vocabulary_path()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for row in encoded.collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
    both = byte_bpe.encode_texts(docs, path, decoded=True)
    assert sorted(map(str, both.collect())) == sorted(str(r) for r in byte_bpe.decode_tokens(encoded, path)
                                                      .select(*both.columns).collect())
    back = {r.doc_id: r.text for r in byte_bpe.decode_tokens(encoded, path).collect()}
    assert back == {row[0]: row[1] or "" for row in ROWS}


def test_personal_data_against_python(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    texts = ["mail a.b@c-1.example.com. or x@y", "4111 1111-1111 1111 and 192.168.001.1 or 1.2.3.999", None, "",
             "call +1 (234) 555-6789. now", "1" * 30000, "a." * 9000 + "@b" + ".c" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in disclosure.find_disclosures(docs).collect()}
    assert got[0] == [("email", "a.b@c-1.example.com")] and got[2] == got[3] == got[5] == []
    assert [kind for kind, _ in got[1]] == ["ip", "card"] and got[4] == [("phone", "+1 (234) 555-6789")]
    assert len(got[6]) == 1


def test_words_that_disclose_a_value(spark):
    # Made-up names beside made-up addresses.
    rows = [(i, f"note {i} from zebulon <z@mail.example.com> about item {i}") for i in range(5)]
    rows += [(9, "zebulon came"), *((i, f"note about item {i}") for i in range(20, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = disclosure.find_disclosures(docs).withColumn("clean", disclosure.generalised_text(F.col("text"), F.col("spans")))
    assert {r.doc_id: r.clean for r in found.collect()}[9] == "<term> came"


def test_words_beside_a_value_in_copies_disclose_it(spark):
    # Made-up signature and number.
    rows = [(i, "regards, zebulon +1 (234) 555-6789") for i in range(30)] + [(90, "zebulon came"), (91, "regards, all")]
    rows += [(i, f"regards, number {i}") for i in range(100, 140)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.spans] for r in disclosure.find_disclosures(docs).collect()}
    assert got[90] == ["zebulon"] and got[91] == []


def test_short_and_distant_words_disclose_a_value(spark):
    # Made-up names, customer number and phone numbers.
    rows = [(i, f"Kim\nnr 4711 user_9\n\x20sales\n+1 (234) 555-6789\n\nitem {i}") for i in range(5)]
    rows += [(i, f"sales {i}: 请联系王小明先生，+86 123 4567 8900") for i in range(10, 14)]
    rows += [(i, f"sales item nr {i} 请联系先生") for i in range(20, 40)] + [(90, "kim, 4711, user_9 or kimono"), (91, "见王小明吗")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.value) for s in r.spans] for r in disclosure.find_disclosures(docs).collect()}
    assert got[90] == [(0, "kim"), (5, "4711"), (11, "user_9")] and got[91] == [(1, "王小明")] and got[20] == []


def test_top_k_against_all_pairs(spark):
    random = np.random.default_rng(1)
    vectors = np.concatenate([random.normal(size=(150, 8)), np.repeat(random.normal(size=(1, 8)), 60, axis=0)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd_rows = [(900, None), (901, [1.0] * 7 + [float("nan")]), (902, []), (903, [None] * 8)]
    table = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in cover_tree.top_k(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    whole, wanted = np.floor(vectors * 256), []
    for q in range(0, len(rows), 10):
        scores = (whole @ whole[q]).astype(int)
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        wanted += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert got == wanted


def test_languages_held_out(spark, odd, none):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    model = language_id.train_language_model(docs.filter("doc_id % 5 != 0"))
    rows = language_id.identify_languages(docs.filter("doc_id % 5 = 0 AND lang IS NOT NULL"), model).toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.97
    unknown = language_id.identify_languages(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model)
    assert {tuple(r)[1:] for r in unknown.collect()} == {("und", 0.0, True)}
    empty = language_id.train_language_model(none)
    assert language_id.identify_languages(docs.limit(2), empty).filter("rejected").count() == 2


def test_toxicity_held_out(spark, none):
    # Made-up sentences; a few invented words mark the toxic ones.
    random = np.random.default_rng(3)
    plain = ["".join(random.choice(list("abcdefghij"), 6)) for _ in range(300)]
    def text(toxic):
        words = list(random.choice(plain, 60))
        if toxic:
            words[5::15] = ["zorgblat", "quivnork", "xulmpish", "wrekkon"]
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.filter("doc_id < 600"))
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 600"), model).toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.95
    unlabelled = toxicity.train_toxicity_model(none.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(none, unlabelled).count() == 0


def test_all_marking_words_count(spark):
    # Made-up words: each toxic text holds four of 200 marking ones.
    random = np.random.default_rng(4)
    made = lambda letters, n: ["".join(random.choice(list(letters), 8)) for _ in range(n)]
    plain, marks = made("abcdefghij", 300), made("qrstuvwxyz", 200)
    def text(i):
        words = list(random.choice(plain, 60))
        if i % 4 == 0:
            words[5::15] = marks[i % 200:i % 200 + 4]
        return " ".join(words)
    docs = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(3000)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.filter("doc_id < 2400"))
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 2400 AND toxic = 1"), model).toPandas()
    assert scored["predicted"].mean() > 0.95


def test_pipeline_keeps_clean_documents(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert rows.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and "token_ids" in rows.columns
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, odd))
    assert docs.select("doc_id").distinct().count() > 970
    # The mix takes words of 701 documents. Of those at the edges of budgets, one a source, it leaves out some.
    drawn = mixing.mix_sources(docs).filter("taken > 0").select("doc_id").distinct()
    left_out = drawn.join(rows, "doc_id", "left_anti").count()
    assert drawn.count() > 700 and left_out <= docs.select("source").distinct().count()


def test_pipeline_stages_on_odd_tables(spark, docs, none):
    own = {"score": 1, "size": 2, "rest": 3, "rejected": 4, "n_lines": 5}
    table = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    wide = table.select("*", *[F.lit(v).alias(k) for k, v in own.items()])
    for name, stage in corpus_pipeline.STAGES:
        for given in (wide, table.limit(0), table.withColumn("lang", F.lit(None).cast("string"))):
            got = stage(spark, given, "")
            assert got.columns[:len(given.columns)] == given.columns, name
            if given is wide:
                assert {tuple(r[k] for k in own) for r in got.collect()} == {tuple(own.values())}, name
            else:
                assert (got.count() == 0) == (given.count() == 0), name
