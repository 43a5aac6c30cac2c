"""Toxic clauses in text, found by a weighted grammar of small transducers.

Every word first gets a class: insult, harm, intent, target, negation, report,
filler or other. Insults are stems learned from labelled texts, each with a
weight; the other classes are short lists of words in English, German, French and
Spanish. Four transducers then rewrite the classes of a clause from left to right:
a harm that someone intends for a target becomes a threat, an insult next to a
target is aimed, and what follows a negation or a reporting word is denied or
reported. Composed into one machine they read each clause once, so "you idiot"
weighs more than "they called it trash", and "kill" alone weighs nothing.

The score of a text is the probability that its heaviest clause gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from tessera.llm.words import Words, batches

MAX_TRAINING_TEXTS = 12_000
#: How far beyond chance (log-likelihood ratio) a stem must go with toxic texts, and in how many of them it occurs at least.
CHANCE, LEAST_TEXTS = 22.0, 4
#: How much likelier than not a clause must be before it tips the balance, as log odds.
CAUTION = 1.0

OTHER, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, FILLER, AIMED, DENIED, REPORTED, THREAT = range(12)
MEANINGS = {INSULT: "insult", AIMED: "aimed insult", DENIED: "denied", REPORTED: "reported", THREAT: "threat"}
#: What a meaning adds to the weight of the word that carries it.
SHIFTS = {INSULT: 0.0, AIMED: 0.5, DENIED: -1.5, REPORTED: -1.0, THREAT: 0.0}
THREAT_WEIGHT = 6.0

# Words of each closed class, by language: English, German, French, Spanish.
CLOSED_CLASSES = {
    HARM: "kill hurt stab shoot beat destroy töten umbringen schlagen erschießen tuer frapper blesser matar golpear herir",
    INTENT: "will gonna going shall werde werden wirst vais va allons voy vamos",
    TARGET: "you your yourself du dich dir euch toi vous usted ustedes ti",
    NEGATION: "not never isn aren nicht kein keine nie pas jamais nunca",
    REPORT: "said says called wrote quoted sagte nannte schrieb écrit appelé dijo llamó escribió",
    FILLER: "a an the such really very so to is are ein eine so sehr zu un une le la les très si una el los muy tan",
}
PREFIX_BYTES = range(4, 9)

#: A table for bytes.translate that leaves small letters, and blanks for all other ASCII characters.
_LETTERS_ONLY = bytes(b if ord("a") <= b <= ord("z") or b >= 0x80 else ord(" ") for b in range(256))
_CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))


@dataclass
class Transducer:
    """Rewrites symbols from left to right. Missing arcs lead back to state 0 and
    leave the symbol as it is."""

    states: int
    arcs: dict[tuple[int, int], tuple[int, int]] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (0, symbol))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that does what feeding the output of ``first`` to ``second`` does."""
    both = Transducer(first.states * second.states)
    for a, b, symbol in product(range(first.states), range(second.states), range(THREAT + 1)):
        next_a, middle = first.step(a, symbol)
        next_b, out = second.step(b, middle)
        both.arcs[a * second.states + b, symbol] = (next_a * second.states + next_b, out)
    return both


def _always(states: int) -> dict[tuple[int, int], tuple[int, int]]:
    """Arcs that keep every state and symbol."""
    return {(state, symbol): (state, symbol) for state in range(states) for symbol in range(THREAT + 1)}


#: An intent, a harm after it and a target after that make a threat.
THREATS = Transducer(3, _always(3) | {(0, INTENT): (1, INTENT), (1, HARM): (2, HARM), (2, TARGET): (0, THREAT)})
#: A negation reaches over fillers to the next word.
NEGATIONS = Transducer(2, {(s, NEGATION): (1, NEGATION) for s in (0, 1)} | {(1, FILLER): (1, FILLER), (1, INTENT): (1, INTENT),
                           (1, HARM): (1, HARM), (1, INSULT): (0, DENIED), (1, THREAT): (0, DENIED)})
#: A target holds for the rest of the clause.
TARGETS = Transducer(2, _always(2) | {(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED)})
#: So does a reporting word.
REPORTS = Transducer(2, _always(2) | {(0, REPORT): (1, REPORT)} | {(1, s): (1, REPORTED) for s in (INSULT, AIMED, THREAT)})
GRAMMAR = reduce(compose, (THREATS, NEGATIONS, TARGETS, REPORTS))


def _prefixes(lower: list[bytes]) -> tuple[Words, np.ndarray]:
    """The words (runs of letters) of texts in lower case, and the first eight bytes of each word as a number."""
    words = Words([t.translate(_LETTERS_ONLY) for t in lower])
    data = np.concatenate([words.bytes, np.zeros(8, np.uint8)])
    keys = np.zeros(len(words.starts), np.uint64)
    for i in range(8):
        at = words.starts + i
        keys = keys << np.uint64(8) | np.where(at < words.ends, data[at], 0).astype(np.uint64)
    return words, keys


def _lower(texts: list[bytes]) -> list[bytes]:
    return [t.decode("utf-8", "replace").lower().encode() for t in texts]


def _cut(keys: np.ndarray, size: int) -> np.ndarray:
    """The keys with all but their first ``size`` bytes zero."""
    return keys & np.uint64((1 << 64) - (1 << 8 * (8 - size)))


def _classes() -> dict[int, int]:
    """The class of each word of the closed classes, by its key."""
    return {int.from_bytes(word.encode()[:8].ljust(8, b"\0"), "big"): kind
            for kind, words in CLOSED_CLASSES.items() for word in words.split()}


@dataclass
class Grammar:
    """Learned insult stems (up to eight bytes, as sorted keys) with their weights,
    and the log odds of a text without any match."""

    stems: np.ndarray
    weights: np.ndarray
    prior: float

    def _insults(self, keys: np.ndarray) -> np.ndarray:
        """The weight of the heaviest stem that each word starts with; 0 without one."""
        heaviest = np.zeros(len(keys))
        if len(self.stems):
            for size in PREFIX_BYTES:
                cut = _cut(keys, size)
                place = np.minimum(np.searchsorted(self.stems, cut), len(self.stems) - 1)
                heaviest = np.maximum(heaviest, np.where(self.stems[place] == cut, self.weights[place], 0))
        return heaviest

    def clauses(self, texts: list[bytes]) -> Iterator[tuple[int, str, str, float]]:
        """Each matched clause: (index of its text, the clause, its meaning, its weight)."""
        lower = _lower(texts)
        words, keys = _prefixes(lower)
        closed = _classes()
        known = np.array(sorted(closed), np.uint64)
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        kinds = np.where(known[place] == keys, np.array([closed[int(k)] for k in known])[place], OTHER)
        weights = self._insults(keys)
        kinds[(weights > 0) & (kinds == OTHER)] = INSULT
        data = b"\n".join([*lower, b""])
        ends = np.flatnonzero(_CLAUSE_ENDS[np.frombuffer(data, np.uint8)])
        clause = np.searchsorted(ends, words.starts)
        matched = np.isin(clause, clause[(kinds == INSULT) | (kinds == HARM)])
        # Runs of other words count as one, since none of them changes what the next one does.
        telling = np.flatnonzero(matched & ((kinds != OTHER) | np.concatenate([[True], kinds[:-1] != OTHER])))
        for group in np.split(telling, np.flatnonzero(np.diff(clause[telling])) + 1) if len(telling) else []:
            state, best = 0, (0.0, OTHER)
            for word in group.tolist():
                state, out = GRAMMAR.step(state, int(kinds[word]))
                if out in MEANINGS:
                    best = max(best, ((weights[word] or THREAT_WEIGHT) + SHIFTS[out], out))
            if best[0] > 0:
                number = clause[group[0]]
                start = int(ends[number - 1]) + 1 if number else 0
                yield (int(words.text[group[0]]), data[start:int(ends[number])].decode("utf-8", "replace").strip(),
                       MEANINGS[best[1]], float(best[0]))


def _signatures(texts: list[bytes]) -> np.ndarray:
    """Three numbers for each text; near copies have most of them in common."""
    words = Words(texts)
    first, hashes = words.runs(3)
    found = np.full((len(texts), 3), np.uint64(0))
    for text, group in zip(*(np.split(x, np.flatnonzero(np.diff(words.text[first])) + 1) for x in (words.text[first], hashes)), strict=True):
        if len(text):
            found[text[0]] = [(group * np.uint64(odd)).min() for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
    return found.view(np.int64)


@arrow_udf(ArrayType(LongType()))
def _signature(texts: pa.Array) -> pa.Array:
    return pa.array([row for batch in batches(texts) for row in _signatures(batch).tolist()][:len(texts)], pa.list_(pa.int64()))


def _count_stems(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of text and toxic, how many toxic and how many other texts hold a word with each stem."""
    for table in tables:
        toxic, done = table.column("toxic").to_numpy() == 1, 0
        for batch in batches(table.column("text")):
            words, keys = _prefixes(_lower(batch))
            stems, which = np.unique(np.concatenate([_cut(keys, n) for n in PREFIX_BYTES]), return_inverse=True)
            pairs = np.unique(which * len(batch) + np.tile(words.text, len(PREFIX_BYTES)))
            which, label = pairs // len(batch), toxic[done + pairs % len(batch)]
            done += len(batch)
            yield pa.record_batch([stems.view(np.int64), np.bincount(which[label], minlength=len(stems)),
                                   np.bincount(which[~label], minlength=len(stems))], ["stem", "toxic", "other"])


def _without_copies(rows: list) -> list:
    """One row for each group of near copies, as far as a signature shows them: a text that
    was copied a hundred times must not make all its words suspicious."""
    for i in range(3):
        rows = list({row["signature"][i] if row["signature"][i] else ("short", row["doc_id"]): row for row in rows}.values())
    return rows


def learn(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> Grammar:
    """Learn insult stems from ``labels`` (doc_id, toxic) of texts in ``docs`` (doc_id, text).

    At most ``max_texts`` labelled texts are used, chosen by a hash of their id, and
    only one of near copies. Labels other than 0 and 1 and ids that are NULL don't
    count; of a repeated id one row is used, and a NULL text counts as empty. Without
    toxic texts no stem is learned, and only threats are found.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_texts))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", _signature("text").alias("signature")).collect()
    rows = _without_copies(sorted({row["doc_id"]: row for row in sorted(rows)}.values()))
    n_toxic = sum(row["toxic"] for row in rows)
    n_other = len(rows) - n_toxic
    prior = float(np.log((n_toxic + 1) / (n_other + 1)))
    if not n_toxic or not n_other:
        return Grammar(np.zeros(0, np.uint64), np.zeros(0), prior)
    used = docs.sparkSession.createDataFrame([(row["doc_id"], row["toxic"]) for row in rows], chosen.schema)
    counts = (texts.join(F.broadcast(used), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic"))
              .select("text", "toxic").mapInArrow(_count_stems, "stem long, toxic long, other long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * n_other > 4 * F.col("other") * n_toxic)).toPandas())
    toxic, other = counts["toxic"].to_numpy(float), counts["other"].to_numpy(float)
    share = (toxic + other) / len(rows)
    beyond = sum(2 * seen * np.log(np.maximum(seen, 1e-9) / expected) for seen, expected in (
        (toxic, share * n_toxic), (other, share * n_other), (n_toxic - toxic, (1 - share) * n_toxic + 1e-9), (n_other - other, (1 - share) * n_other + 1e-9)))
    weights = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1))
    stems = counts["stem"].to_numpy(np.int64).view(np.uint64)
    kept = np.flatnonzero(beyond > CHANCE)
    kept = kept[np.argsort(stems[kept])]
    return Grammar(stems[kept], weights[kept], prior)


def scorer(docs: DataFrame, grammar: Grammar) -> Column:
    """A struct column for ``docs.text``: ``score``, from 0 to 1, and ``clauses``, the matched
    clauses in lower case with their meaning and weight. NULL scores as an empty text."""

    @arrow_udf("score double, clauses array<struct<clause string, meaning string, weight double>>")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for batch in batches(texts):
            clauses: list[list] = [[] for _ in batch]
            for text, clause, meaning, weight in grammar.clauses(batch):
                clauses[text].append({"clause": clause, "meaning": meaning, "weight": weight})
            for own in clauses:
                odds = grammar.prior - CAUTION + max((c["weight"] for c in own), default=0.0)
                found.append({"score": float(1 / (1 + np.exp(-odds))), "clauses": own})
        return pa.array(found[:len(texts)], pa.struct([("score", pa.float64()), ("clauses", pa.list_(pa.struct(
            [("clause", pa.string()), ("meaning", pa.string()), ("weight", pa.float64())])))]))

    return score(docs["text"])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a grammar that never sees a third of the labels.

    Predictions for the documents held out can thus be measured against their
    labels. Returns doc_id, held_out, score, predicted (1 if the score is at least
    0.7) and clauses for every row, repeated ones and those without text included.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    grammar = learn(docs, labels.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), scorer(docs, grammar).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.clauses"))
