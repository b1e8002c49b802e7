"""Find personal data, and the terms that give it away, and take both out of texts.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Any other term of a
text with such an entity can reveal it too: over the corpus, the information that a term carries
about an entity is log2 of how much likelier the entity is in a text once the term is there. Terms
above the threshold are marked wherever they stand. Copies of a whole text count as one text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices
from propflow.llm.repeated_passages import LAST_ID
from propflow.storage import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: Texts, naming the entity as often as any text does, that are added to those of each term. They
#: keep words found in one text only, as most rare words are, from passing for sure signs.
PRIOR_TEXTS = 2
#: A disclosing term names its entity at least so often, and carries so many bits about it.
MIN_SHARE, MIN_BITS = 0.5, 3.0
TRIMMED = ".,;:!?()\"'"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def find_personal_data(text: str) -> list[Span]:
    """Kind, start and end of each entity, by kind and then by start. Per kind, matches are the
    leftmost ones and do not overlap; a match that fails its check is dropped as a whole."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return found


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans join,
    and terms are left out without a mark."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            parts += [text[done:start], "" if kind == "term" else f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def terms_outside(text: str, spans: list[Span]) -> set[str]:
    """The terms of a text, without words that are part of an entity."""
    taken, at, terms = sorted((start, end) for _, start, end in spans), 0, set()
    for m in _WORD.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            terms.add(m.group().strip(TRIMMED))
    return terms - {""}


def _with_entities(texts: DataFrame) -> DataFrame:
    """Entities and other terms of each text that has entities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, weight in zip(part.column("text").to_pylist(), part.column("weight").to_pylist()):
                    spans = find_personal_data(text)
                    if spans:
                        rows.append((list({text[start:end] for _, start, end in spans}), list(terms_outside(text, spans)), weight))
                types = [pa.list_(pa.string())] * 2 + [pa.float64()]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["entities", "terms", "weight"])

    return texts.mapInArrow(run, "entities array<string>, terms array<string>, weight double")


def _terms(text: Column) -> Column:
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.array_distinct(F.transform(words, lambda w: F.btrim(w, F.lit(TRIMMED))))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms that reveal an entity, with the ``bits`` they carry about it (largest, if several).

    The share of a term's texts that name the entity and the bits are estimated over all different
    texts, wherever in a text the two stand.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("copy_of", F.xxhash64("text"))
    copies = cut_lineage(texts.groupBy("copy_of").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "copies")
    total = docs.count() - (copies.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    # The copies of a text weigh 1 together, so sums of weights are numbers of different texts.
    texts = texts.join(copies, "copy_of", "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    number = F.round(F.sum("weight"))
    held = cut_lineage(_with_entities(texts), "texts-with-entities")
    # A term of one text never reaches the smallest share, nor do the terms of an entity in one text.
    entities = cut_lineage(held.select(F.explode("entities").alias("entity"), "weight").groupBy("entity")
                           .agg(number.alias("n_entity")).where("n_entity > 1"), "entities")
    if entities.isEmpty():
        return entities.select(F.col("entity").alias("term"), F.lit(0.0).alias("bits"))
    usual = F.col("n_entity") / total

    def revealing(scored: DataFrame) -> DataFrame:
        share = (F.col("n") + PRIOR_TEXTS * usual) / (F.col("n_term") + PRIOR_TEXTS)
        return (scored.withColumns({"share": share, "bits": F.log2(share / usual)})
                .where((F.col("share") >= MIN_SHARE) & (F.col("bits") >= MIN_BITS)))

    pairs = (held.select(F.explode("entities").alias("entity"), "terms", "weight").join(entities, "entity")
             .select("entity", "n_entity", F.explode("terms").alias("term"), "weight")
             .groupBy("entity", "n_entity", "term").agg(number.alias("n")).where("n > 1"))
    # Terms too frequent in texts with entities are so in all texts; only the others are counted there.
    near = held.select(F.explode("terms").alias("term"), "weight").groupBy("term").agg(number.alias("n_term"))
    pairs = cut_lineage(revealing(pairs.join(near, "term")).select("entity", "n_entity", "term", "n"), "pairs")
    candidates = cut_lineage(pairs.select("term").distinct(), "candidates")
    frequency = (texts.select(F.explode(_terms(F.col("text"))).alias("term"), "weight").join(candidates, "term", "left_semi")
                 .groupBy("term").agg(number.alias("n_term")))
    return revealing(pairs.join(frequency, "term")).groupBy("term").agg(F.max("bits").alias("bits"))


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` (kind:start:end, in code points), counts and ``clean_text``.

    ``docs`` needs doc_id and text; null texts count as empty, repeated rows are all marked, and
    columns with the names of added ones are replaced. ``base`` holds what patterns find,
    ``spans`` also the disclosing terms (kind ``term``).
    """
    terms = cut_lineage(disclosing_terms(docs), "terms")
    added = ["base", "spans", *(f"n_{k}" for k in KINDS), "clean_text"]
    kept = docs.drop(*added, "terms_")
    if terms.isEmpty():
        kept = kept.withColumn("terms_", F.array().cast("array<string>"))
    else:
        keys = {"key_": F.coalesce("doc_id", F.lit(LAST_ID)), "tie_": F.hash("text")}
        listed = (docs.select(*(c.alias(k) for k, c in keys.items()), F.explode(_terms(F.col("text"))).alias("term"))
                  .join(terms, "term").groupBy("key_", "tie_").agg(F.collect_set("term").alias("terms_")))
        kept = kept.withColumns(keys).join(cut_lineage(listed, "terms-of-texts"), ["key_", "tie_"], "left").drop("key_", "tie_")
    columns = [c for c in kept.columns if c != "terms_"]
    schema = kept.drop("terms_").withColumns(
        {"base": F.lit(""), "spans": F.lit("")} | {f"n_{k}": F.lit(0).cast("long") for k in KINDS} | {"clean_text": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, terms_here in zip(part.column("text").to_pylist(), part.column("terms_").to_pylist()):
                    text = text or ""
                    base = find_personal_data(text)
                    more = []
                    if terms_here:
                        for m in _WORD.finditer(text):
                            word = m.group().strip(TRIMMED)
                            if word in terms_here:
                                start = m.start() + m.group().index(word)
                                more.append(("term", start, start + len(word)))
                    kinds = [k for k, _, _ in base]
                    rows.append((spans_text(base), spans_text(base + more), *map(kinds.count, KINDS), redact(text, base + more)))
                types = [pa.string()] * 2 + [pa.int64()] * len(KINDS) + [pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], [*columns, *added])

    return kept.mapInArrow(run, schema)


def sanitise(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data and disclosing terms taken out of ``text``."""
    # The text travels once, beside the other columns.
    others = F.struct(F.lit(0).alias("no_text_"), *(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    marked = mark_personal_data(docs.select(others.alias("row_"), "doc_id", "text"))
    return marked.select(*(F.when(F.col("text").isNotNull(), F.col("clean_text")).alias(c) if c == "text" else F.col(f"row_.`{c}`")
                           for c in docs.columns))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mark_personal_data(docs).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
