"""Find and generalise personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The corpus then tells
which words reveal such a value: a word that keeps occurring beside the same
value and hardly anywhere else leaves little doubt about it (Sanchez and Batet, 2016). All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import hash128, materialize, small_side

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
ENDED = "\x01"
PARAGRAPH = r"\n[\x20\t\r]*+\n"
# Thai to Lao, Myanmar, Khmer, kana and Chinese characters: scripts without spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
IN_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}_&&[^{UNSPACED}]]"

# A separator that doesn't lead on to another character of its kind is first replaced by a
# character of the same length. The patterns then need no repeated groups, which
# would overflow the stack on very long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+\x01-]))[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9][0-9\x20-]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def matches(text: Column, pattern: Column | str) -> Column:
    """All leftmost matches as structs (start, end, value), in code points, end exclusive."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,value:string>>) AS spans)")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, empty, step, lambda done: done["spans"])


def base_spans(text: Column) -> Column:
    """Spans of personal data as structs (kind, start, end, value), ordered by kind, then start."""
    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    def small_parts(span: Column) -> Column:
        parts = F.split(span["value"], r"\.")
        return F.forall(parts, lambda p: F.coalesce(F.ltrim(p, F.lit("0")).rlike("^[0-9]{0,3}$")
                                                    & (F.concat(F.lit("0"), F.substring(p, -3, 3)).cast("int") <= 255),
                                                    F.lit(False)))

    dotted = F.regexp_replace(F.translate(text, ENDED, " "), r"\.(?![A-Za-z0-9-])", ENDED)
    grouped = F.regexp_replace(text, r"[\x20-](?![0-9])", "x")
    found = {
        "email": F.when(F.contains(text, F.lit("@")), matches(dotted, EMAIL)),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(matches(text, IP), small_parts)),
        "card": F.when(text.rlike(r"[0-9][\x20-]?[0-9]"), F.filter(
            matches(grouped, CARD), lambda s: F.length(digits(s)).between(16, 19) & F.call_function("luhn_check", digits(s)))),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            matches(text, PHONE), lambda s: F.length(digits(s)).between(8, 15))),
    }
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")
    return F.concat(*[labelled(F.coalesce(found[kind], none), kind) for kind in KINDS])


def labelled(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end"), s["value"].alias("value")))


def words(text: Column) -> Column:
    """Distinct words and numbers in lower case; in scripts without spaces, every two neighbouring characters."""
    text = F.lower(text)
    pairs = F.when(text.rlike(f"[{UNSPACED}]"), F.regexp_extract_all(text, F.lit(f"(?=([{UNSPACED}]{{2}}))"), F.lit(1)))
    return F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(f"{IN_WORD}++"), F.lit(0)),
                                     F.coalesce(pairs, F.expr("CAST(array() AS array<string>)"))))


def any_of(terms: Column) -> Column:
    """A pattern for whole words among ``terms``, and for runs of characters whose pairs are among them."""
    def one_of(is_pair: bool) -> Column:
        chosen = F.filter(terms, lambda t: t.rlike(f"^[{UNSPACED}]") == F.lit(is_pair))
        return F.array_join(F.concat(F.array(F.lit("(?!)")), chosen), "|")

    return F.concat(F.lit(f"(?<!{IN_WORD})(?:"), one_of(False), F.lit(f")(?!{IN_WORD})|(?:(?="), one_of(True), F.lit(").)++."))


def revealing_terms(found: DataFrame, min_documents: int = 2, max_doubt: float = 1.0) -> DataFrame:
    """Words that disclose a protected value: one column ``term``.

    ``found`` has ``text`` and its base ``spans``. A word discloses a value if it stands in its
    paragraph in at least ``min_documents`` documents, as one alone can't show that they belong
    together, and if knowing the word leaves at most ``max_doubt`` bits of doubt about the value:
    -log2 of the share of the word's documents that hold the value beside it. Every document
    counts, copies too.

    Values that share all their paragraphs have the same words beside them, so one stands for all.
    """
    texts = found.filter(F.size("spans") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    others = generalised_text(F.col("part"), labelled(F.col("spans"), ""))
    parts = materialize(
        texts.select(F.xxhash64("text").alias("document"), "copies", F.posexplode(F.split("text", PARAGRAPH)).alias("at", "part"))
        .withColumn("spans", base_spans(F.col("part"))).filter(F.size("spans") > 0)
        .select("document", "copies", "at", words(others).alias("terms"),
                F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"])))).alias("values")))
    values = parts.select("document", "copies", "at", F.explode("values").alias("value"))
    places = [F.bit_xor(place).alias(f"place{i}") for i, place in enumerate(hash128(F.col("document"), F.col("at")))]
    repeated = (values.groupBy("value", "document", "copies").agg(*places)
                .groupBy("value").agg(F.sum("copies").alias("documents"), F.bit_xor("place0").alias("place0"),
                                      F.bit_xor("place1").alias("place1"))
                .filter(F.col("documents") >= min_documents)
                .groupBy("place0", "place1").agg(F.min("value").alias("value")).select("value"))
    beside = (values.join(small_side(materialize(repeated)), "value").join(parts.drop("copies", "values"), ["document", "at"])
              .select("document", "copies", "value", F.explode("terms").alias("term")).distinct())
    pairs = materialize(beside.groupBy("value", "term").agg(F.sum("copies").alias("together"))
                        .filter(F.col("together") >= min_documents)
                        .groupBy("term").agg(F.max("together").alias("together")))
    if pairs.isEmpty():
        return pairs.select("term")
    spread = (found.select(F.explode(words(F.col("text"))).alias("term"))
              .join(small_side(pairs), "term").groupBy("term", "together").agg(F.count("*").alias("documents")))
    doubt = -F.log2(F.col("together") / F.col("documents"))
    return materialize(spread.filter(doubt <= max_doubt).select("term"))


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_documents: int = 2, max_doubt: float = 1.0) -> DataFrame:
    """``docs`` with ``spans``: structs (kind, start, end, value) by kind, then start.

    The kinds are email, ip, card, phone, and term for words that disclose one of those. Every
    whole text is searched. A null text counts as empty and has no spans. Repeated rows get equal
    spans; an empty table gives an empty result. A column of ``docs`` named spans is replaced.
    """
    docs = docs.drop("spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    terms = revealing_terms(docs.select(text.alias("text")).withColumn("spans", base_spans(F.col("text"))),
                            min_documents, max_doubt)
    based = docs.withColumn("spans", base_spans(text))
    if terms.isEmpty():
        return based
    holds = materialize(docs.select(F.col(id_col).alias("_id"), F.explode(words(text)).alias("term"))
                        .join(small_side(terms), "term")
                        .groupBy("_id").agg(F.collect_set("term").alias("_terms")))
    more = F.when(F.col("_terms").isNotNull(), labelled(matches(F.lower(text), any_of(F.col("_terms"))), TERM))
    return (based.join(small_side(holds), F.col(id_col).eqNullSafe(F.col("_id")), "left")
            .withColumn("spans", F.when(F.col("_terms").isNull(), F.col("spans")).otherwise(F.concat("spans", more)))
            .drop("_id", "_terms"))


def generalised_text(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans count once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(span["end"].alias("at"), F.concat(done["out"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        return F.when(span["start"] >= done["at"], new).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
