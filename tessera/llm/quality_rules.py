"""Quality rules that vote, weighted by how reliable they prove to be.

A document is not dropped because one rule objects. Each rule votes that it is
good or poor, or abstains. Expectation-maximisation estimates, without labels,
how often each rule objects to good and to poor documents, and from these the
posterior probability that a document is good (the latent class model of Dawid
and Skene). A rule that objects at random thus hardly counts, while one that
never objects to good text decides alone.

All work on texts is done by Spark's own functions. The votes of all documents
are counted by pattern; there are at most 3 to the power of the number of rules
patterns, so the estimation itself needs only that small table of counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import run_dir

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words in repeated three-word runs

#: Share measured -> (at or below: good, above: poor); between them the rule abstains.
RULES = {
    "symbols_per_word": (0.05, 0.20),
    "repeated_words": (0.20, 0.35),
    "repeated_lines": (0.10, 0.50),
    "capital_letters": (0.10, 0.30),
    "marks_in_words": (0.08, 0.14),
    "repeats_per_word": (0.80, 0.90),
}
#: Where the estimation starts: share of poor documents, and how often a rule
#: objects to good and to poor ones. The latter two also enter the estimates with
#: the weight of PRIOR documents of each class.
POOR_SHARE, OBJECTS_TO_GOOD, OBJECTS_TO_POOR = 0.1, 0.01, 0.5
PRIOR = 10.0


def _without(text: Column, letters: str) -> Column:
    return F.char_length(F.translate(text, letters, ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``measured`` with the counts and shares that the rules look at.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines
    that hold a word and equal an earlier line; ``n_repeat_words`` counts words in
    three-word runs that occur twice or more in the text. A NULL text counts as
    empty. Existing columns named like the new ones are replaced in the result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, r"[ \x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    n_words = F.size("_words")
    # Runs are compared by hash. The low bits of each hash are replaced by the
    # run's place, so that one sort brings equal runs together with their places.
    place_bits = F.length(F.bin(n_words))
    high = F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("_place_bits"))
    runs = F.transform(F.slice("_words", 1, F.greatest(n_words - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("_words", i + 1), F.get("_words", i + 2)).bitwiseAND(F.col("_high")).bitwiseOR(i.cast("long")))

    def same_run(run: Column, at: Column) -> Column:
        return F.coalesce(run.bitwiseXOR(F.get("_runs", at)).bitwiseAND(F.col("_high")) == 0, F.lit(False))

    repeated = F.filter("_runs", lambda run, i: same_run(run, i + 1) | same_run(run, F.when(i > 0, i - 1)))
    in_repeats = F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda run: F.transform(
        F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: run.bitwiseAND(F.bitwise_not("_high")) + k)))))
    marks = F.regexp_count(body, F.lit(r"[^\p{L}\p{M}\p{N}\s]"))
    capitals = F.regexp_count(body, F.lit(r"\p{Lu}"))

    counted = (docs.withColumn("_words", words)
               .withColumn("_place_bits", place_bits)
               .withColumn("_high", high)
               .withColumn("_runs", F.sort_array(runs)))
    per_word = F.greatest(n_words, F.lit(1))
    per_char = F.greatest(_without(body, WHITE), F.lit(1))
    return counted.withColumn("measured", F.struct(
        n_words.cast("long").alias("n_words"),
        _without(body, WHITE).cast("long").alias("word_chars"),
        (F.char_length(body) - _without(body, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        in_repeats.cast("long").alias("n_repeat_words"),
        F.greatest(F.size(lines), F.lit(1)).alias("n_lines"),
        (marks / per_char).alias("marks_in_words"),
        (capitals / per_char).alias("capital_letters"),
        (1 - F.size(F.array_distinct("_words")) / per_word).alias("repeats_per_word"),
    )).drop("_words", "_place_bits", "_high", "_runs")


def _votes() -> Column:
    """One letter per rule: g good, p poor, - abstains."""
    m = F.col("measured")
    per_word = F.greatest(m.n_words, F.lit(1))
    shares = {
        "symbols_per_word": m.n_symbols / per_word,
        "repeated_words": m.n_repeat_words / per_word,
        "repeated_lines": m.n_dup_lines / m.n_lines,
    }
    return F.concat(*[F.when(shares.get(rule, m[rule]) <= good, "g").when(shares.get(rule, m[rule]) > poor, "p").otherwise("-")
                      for rule, (good, poor) in RULES.items()])


def estimate(patterns: list[tuple[str, int]], rules: int, rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """The share of poor documents, and per rule how often it objects to good and
    to poor documents when it votes, from (votes, documents) pairs."""
    poor, objects = POOR_SHARE, [(OBJECTS_TO_GOOD, OBJECTS_TO_POOR)] * rules
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        weights = [n / (1 + math.exp(log_odds(votes, poor, objects))) for votes, n in patterns]
        new = []
        for rule in range(rules):
            rates = []
            for counts, start in (([n - w for (_, n), w in zip(patterns, weights, strict=True)], OBJECTS_TO_GOOD),
                                  (weights, OBJECTS_TO_POOR)):
                votes = [(v[rule], c) for (v, _), c in zip(patterns, counts, strict=True) if v[rule] != "-"]
                rates.append((sum(c for v, c in votes if v == "p") + PRIOR * start) / (sum(c for _, c in votes) + PRIOR))
            # An objection never speaks for a document.
            new.append((min(rates), rates[1]))
        before, objects = objects, new
        poor = (sum(weights) + PRIOR * POOR_SHARE) / (total + PRIOR)
        if max(abs(a - b) for x, y in zip(before, objects, strict=True) for a, b in zip(x, y, strict=True)) < 1e-9:
            break
    return poor, objects


def log_odds(votes: str, poor: float, objects: list[tuple[float, float]]) -> float:
    """Log of the odds that a document with these votes is good, kept within +-500."""
    odds = math.log((1 - poor) / poor)
    for vote, (good_rate, poor_rate) in zip(votes, objects, strict=True):
        odds += {"p": math.log(good_rate / poor_rate), "g": math.log((1 - good_rate) / (1 - poor_rate)), "-": 0.0}[vote]
    return max(-500.0, min(500.0, odds))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` and ``kept`` to documents with the struct ``measured``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word runs. ``quality``: the posterior probability that the
    document is good, learned from all documents that pass this. ``kept``: not
    ``base_failed`` and a quality of at least a half. An empty table stays empty;
    repeated rows are judged alike. The measured rows are written once to the
    shared folder, since they are read twice.
    """
    spark = measured.sparkSession
    staged = f"{run_dir(spark, 'quality')}/measured"
    m = F.col("measured")
    measured.withColumns({
        "base_failed": (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED * m.n_words),
        "votes": _votes(),
    }).write.option("compression", "zstd").parquet(staged)
    rows = spark.read.parquet(staged)
    counts = rows.where(~F.col("base_failed")).groupBy("votes").count().collect()  # 3 ** len(RULES) rows at most
    poor, objects = estimate(sorted((r["votes"], r["count"]) for r in counts), len(RULES))

    def evidence(rule: int) -> Column:
        good_rate, poor_rate = objects[rule]
        vote = F.substring("votes", rule + 1, 1)
        return (F.when(vote == "p", math.log(good_rate / poor_rate))
                .when(vote == "g", math.log((1 - good_rate) / (1 - poor_rate))).otherwise(0.0))

    odds = reduce(lambda a, b: a + b, map(evidence, range(len(RULES))), F.lit(math.log((1 - poor) / poor)))
    quality = 1 / (1 + F.exp(-odds))
    return rows.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its id, the counts behind the rules, and the verdict."""
    return judge(measure(docs.select("doc_id", "text")).drop("text")).select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", "base_failed", "kept", "quality", "votes")


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their columns unchanged."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return judge(measure(docs.select(own, F.col("text").alias("text"))).drop("text")).where("kept").select("doc.*")
