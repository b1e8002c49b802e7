"""Text quality by weak supervision, in Spark functions only.

Each rule looks at one property of a text and votes that it is bad, votes that it is good, or
abstains. Nobody labels anything: expectation-maximisation finds how accurate each rule is from
how the rules agree over the whole corpus, and the posterior probability that a text is good
replaces a chain of filters that must all pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.row_numbers import numbered, without
from propflow.storage import Workspace, cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MIN_POSTERIOR = 0.5


def _length_without(text: Column, letters: str) -> Column:
    return F.char_length(F.translate(text, letters, ""))


def _repeat_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more, given each window's hash.

    Sorting puts equal windows side by side; the flagged starts, sorted again, each cover up to
    three words that the one before did not.
    """
    def start_if_repeated(by_hash: Column):
        return lambda e, j: F.when((e["h"] == F.get(by_hash, j - 1)["h"]) | (e["h"] == F.get(by_hash, j + 1)["h"]), e["i"])

    # A one-element transform binds the sorted array, so that it is computed once for each text.
    def starts(by_hash: Column) -> Column:
        return F.array_sort(F.array_compact(F.transform(by_hash, start_if_repeated(by_hash))))

    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    flagged = F.get(F.transform(F.array(placed), starts), F.lit(0))
    return F.aggregate(
        flagged, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules look at; a null text has no words.

    Words are runs of characters other than ASCII white space. Adds n_words, word_chars,
    n_symbols, n_dup_lines (lines with a word that equal an earlier line), n_repeat_words, and
    the helpers n_shouts (exclamation marks) and n_capitals.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.char_length(F.translate(x, SPACES, "")) > 0)
    measured = docs.withColumns({"words_": words, "lines_": lines})
    n = F.size("words_")
    word = lambda i: F.get(F.col("words_"), i)
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), lambda i: F.xxhash64(
        word(i), word(i + 1), word(i + 2)))).otherwise(F.array().cast("array<bigint>"))
    return measured.withColumns({
        "n_words": n.cast("long"),
        "word_chars": _length_without(text, SPACES).cast("long"),
        "n_symbols": (F.char_length(text) - _length_without(text, SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"),
        "n_lines": F.size("lines_").cast("long"),
        "n_shouts": (F.char_length(text) - _length_without(text, "!")).cast("long"),
        "n_capitals": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long"),
        "windows_": windows,
    }).drop("words_", "lines_").withColumn("n_repeat_words", _repeat_words(F.col("windows_"))).drop("windows_")


def rule_votes() -> dict[str, Column]:
    """Votes by rule: 1 bad, 0 good, -1 abstains.

    A rule that looks for one fault abstains where it finds none: a text without shouting may
    still be a table. Only ``prose`` vouches for a text.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    mean = F.col("word_chars") / words
    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    faults = {
        "symbols": symbols > 0.2,
        "repeats": repeats > 0.3,
        "lines": (F.col("n_lines") >= 4) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "shouts": F.col("n_shouts") / words > 0.3,
        "capitals": capitals > 0.4,
        "word_length": (mean < 2) | (mean > 15),
        "short": F.col("n_words") < MIN_WORDS,
    }
    prose = (symbols <= 0.2) & (repeats <= 0.3) & mean.between(3, 12) & (capitals <= 0.4)
    return {name: F.when(fault, 1).otherwise(-1) for name, fault in faults.items()} | {
        "prose": F.when(prose, 0).otherwise(-1)}


@dataclass(frozen=True)
class VoteModel:
    """Share of bad texts, and for each rule how likely each vote is on bad and good texts."""
    bad: float
    given_bad: list[dict[int, float]]
    given_good: list[dict[int, float]]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        """Log odds that a text with these votes is bad."""
        return math.log(self.bad / (1 - self.bad)) + sum(
            math.log(b[v] / g[v]) for b, g, v in zip(self.given_bad, self.given_good, votes))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over counted vote patterns, at most 3 ** rules of them.

    Starts from rules that are right four times in five. A rule's vote stays at least as likely
    on the texts it names as on the others, so the two classes cannot change places.
    """
    rules = len(patterns[0][0]) if patterns else 0
    start = ({1: .4, 0: .1, -1: .5}, {1: .02, 0: .6, -1: .38})
    model = VoteModel(0.1, [dict(start[0]) for _ in range(rules)], [dict(start[1]) for _ in range(rules)])
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        weights = [(votes, n, 1 / (1 + math.exp(-max(-500, min(500, model.log_odds(votes)))))) for votes, n in patterns]
        n_bad = sum(n * p for _, n, p in weights)
        given_bad, given_good = [], []
        for r in range(rules):
            bad, good = {}, {}
            for vote in (1, 0, -1):
                bad[vote] = (sum(n * p for v, n, p in weights if v[r] == vote) + start[0][vote]) / (n_bad + 1)
                good[vote] = (sum(n * (1 - p) for v, n, p in weights if v[r] == vote) + start[1][vote]) / (total - n_bad + 1)
            good[1], bad[0] = min(good[1], bad[1]), min(bad[0], good[0])
            given_bad.append(bad)
            given_good.append(good)
        model = VoteModel(min(0.5, (n_bad + 1) / (total + 10)), given_bad, given_good)
    return model


def score_quality(measured: DataFrame) -> DataFrame:
    """Add base_failed, ``quality`` (posterior that the text is good) and kept to measured texts.

    ``base_failed`` holds for fewer than 50 words or more than half of them in repeated
    three-word windows; such texts are not kept. Repeated rows count as often as they occur.
    Columns of the input with the names of added ones are replaced.
    """
    votes = rule_votes()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = measured.withColumns({"base_failed": failed, "votes_": F.array(*votes.values())})
    counted = voted.groupBy("votes_").count().collect()  # at most 3 ** rules rows
    model = fit_votes([(tuple(r.votes_), r["count"]) for r in counted])
    terms = [F.element_at(F.create_map(*(F.lit(x) for v in (1, 0, -1) for x in (v, math.log(b[v] / g[v])))),
                          F.get(F.col("votes_"), F.lit(i)))
             for i, (b, g) in enumerate(zip(model.given_bad, model.given_good))]
    odds = sum(terms, F.lit(math.log(model.bad / (1 - model.bad))))
    return voted.withColumn("quality", 1 / (1 + F.exp(odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= MIN_POSTERIOR)).drop("votes_")


def keep_good_texts(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """The rows of ``docs`` whose text is probably good, with their columns as they are.

    ``in_files`` saves a copy of the input if it is read straight from files.
    """
    work = Workspace(docs.sparkSession, "quality")
    rows = numbered(docs, work, in_files)
    # Written without the texts, so that each text is measured once for fitting and for judging.
    measured = work.write(text_measures(rows.select("row", "input.text")).drop("text"), "measures")
    return without(rows, score_quality(measured))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, base rules and the verdict of weakly supervised rules for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    measured = cut_lineage(text_measures(docs).drop("text"), "measures")  # fitted and then applied
    return score_quality(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
