"""Document quality from weak labels.

Simple heuristics vote on every document: some on its form (symbols, capitals, repetition),
some on its tone (abusive English words; they are silent on texts in other languages).  Reviewers'
labels, where there are any, are one more vote.  Votes overlap and err.  Expectation-maximisation
estimates how far each heuristic can be trusted from the agreement over the whole corpus, which
gives every pattern of votes the probability of its class.  These posterior labels train a linear
scorer over hashed features on a bounded sample of all documents, reviewed or not; the scorer then
judges all documents, also where all voters are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.textarrays import (BYTE_CODES, LOWER, WHITE_SPACE, distinct, prefix_sums, scrambled, span_hashes,
                                       text_bytes, text_slices, word_hashes, word_spans)

#: Documents that the scorers are fitted on, at most.
SAMPLE = 20_000
BUCKETS = 1 << 18
#: Words also count by how they start: by so many bytes, and one less.
PREFIX = 5
ABSTAIN, GOOD, BAD = 0, 1, 2

#: English words that insult people, by kind.
INSULTING_NOUNS = """clown coward creep cretin dimwit dunce fool freak garbage halfwit idiot imbecile jerk loser lowlife
maggot moron nitwit parasite scum scumbag simpleton swine trash vermin weirdo""".split()
INSULTING_ADJECTIVES = """brainless contemptible despicable disgusting dumb filthy hideous idiotic moronic pathetic
repulsive revolting stupid useless vile worthless wretched""".split()
#: Texts with fewer of these words are not taken for English.
ENGLISH_WORDS = "and for from is it not of that the this to with you".split()
LEAST_ENGLISH = 0.01

LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
PLAIN_SIGNS = np.zeros(256, bool)
PLAIN_SIGNS[list(b".,;:'\"()?-")] = True
SIGNS = ~LETTERS & ~WHITE_SPACE


def _hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return word_hashes(data, offsets[:-1], offsets[1:])


NOUNS, ADJECTIVES, ENGLISH = map(_hashes_of, (INSULTING_NOUNS, INSULTING_ADJECTIVES, ENGLISH_WORDS))


class Measured:
    """Votes and features of some texts."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        self.count = len(texts)
        starts, ends, first = word_spans(data, offsets, LETTERS[data])
        owner = np.repeat(np.arange(self.count), np.diff(first))
        words = word_hashes(data, starts, ends)
        lengths = np.maximum(np.diff(offsets), 1)
        total = np.maximum(np.diff(first), 1)

        def share(mask: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(mask)])
            return (sums[offsets[1:]] - sums[offsets[:-1]]) / lengths

        capitals = UPPER[data[ends - 1]] & (ends - starts > 1)
        self.capitals = np.bincount(owner, capitals, self.count) / total
        self.odd_signs = share(SIGNS[data] & ~PLAIN_SIGNS[data])
        self.signs = share(SIGNS[data])
        lines, line_ends, line_first = word_spans(data, offsets, data != 10)
        line_owner = np.repeat(np.arange(self.count), np.diff(line_first))
        keys = scrambled(word_hashes(data, lines, line_ends) + line_owner.astype(np.uint64))
        fresh = np.zeros(len(keys), bool)
        fresh[np.unique(keys, return_index=True)[1]] = True
        self.repeated = np.bincount(line_owner, (~fresh) * (line_ends - lines), self.count) / lengths
        self.word_length = np.bincount(owner, ends - starts, self.count) / total
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        self.echoes = np.bincount(owner, again, self.count) / total
        self.nouns = np.bincount(owner, np.isin(words, NOUNS), self.count)
        self.adjectives = np.bincount(owner, np.isin(words, ADJECTIVES), self.count)
        self.english = np.bincount(owner, np.isin(words, ENGLISH), self.count) >= LEAST_ENGLISH * total
        self.empty = np.diff(first) == 0

        self._parts = data, offsets, starts, ends, owner, words, total

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct features: owner and bucket, by owner."""
        data, offsets, starts, ends, owner, words, total = self._parts
        sign_starts, sign_ends, sign_first = word_spans(data, offsets, SIGNS[data])
        sign_owner = np.repeat(np.arange(self.count, dtype=np.uint64), np.diff(sign_first))
        short = np.uint64(2**36 - 1)
        signs, times = distinct(sign_owner << np.uint64(36) | word_hashes(data, sign_starts, sign_ends) & short, counts=True)
        sign_owner = (signs >> np.uint64(36)).astype(np.int64)
        level = np.log2(times / total[sign_owner] + 2**-9).astype(np.int64)
        shape = np.concatenate([scrambled((np.minimum(x * 8, 15)).astype(np.uint64) + np.uint64(100 * (k + 1)))
                                for k, x in enumerate((self.capitals, self.odd_signs * 4, self.repeated,
                                                       self.word_length / 8, self.echoes * 2))])
        long = ends - starts > PREFIX
        sums = prefix_sums(data, BYTE_CODES[LOWER])
        stems = [span_hashes(sums, starts[long], starts[long] + n) ^ np.uint64(n) for n in (PREFIX - 1, PREFIX)]
        features = np.concatenate([words, *stems, scrambled((signs & short) + level.astype(np.uint64)), shape])
        owners = np.concatenate([owner, owner[long], owner[long], sign_owner, np.tile(np.arange(self.count), 5)])
        cells = distinct(owners * BUCKETS + (features & np.uint64(BUCKETS - 1)).astype(np.int64))
        return cells // BUCKETS, cells % BUCKETS

    def form_votes(self) -> np.ndarray:
        """One column per heuristic on form."""
        def vote(value, good, bad):
            return np.select([self.empty | (value >= bad), value <= good], [BAD, GOOD], ABSTAIN)
        return np.stack([vote(self.odd_signs, 0.02, 0.06), vote(self.signs, 0.06, 0.12), vote(self.capitals, 0.1, 0.3),
                         vote(self.repeated, 0.2, 0.5), vote(self.echoes, 0.05, 0.2), vote(np.abs(self.word_length - 6), 3, 5)], 1)

    def tone_votes(self) -> np.ndarray:
        """One column per heuristic on tone."""
        return np.stack([np.where(self.english, np.where(n > 0, BAD, GOOD), ABSTAIN) for n in (self.nouns, self.adjectives)], 1)

    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """The heuristics' votes on form and on tone as one number of base 3 each."""
        return tuple(votes @ 3 ** np.arange(votes.shape[1]) for votes in (self.form_votes(), self.tone_votes()))


FORM, TONE = 7, 3  # voters; the reviewers are the last
#: How sure a reviewer's label is.
REVIEWED = 0.999
#: What the heuristics say about a pattern of votes counts as much as so many reviewed documents with it.
HEURISTICS = 2


def posterior(counts: np.ndarray, voters: int, rounds: int = 50) -> np.ndarray:
    """The probability that a document with each pattern of votes is bad, by expectation-maximisation.

    ``counts`` has the documents by pattern.  Each heuristic has a rate of each vote given either
    class; classes start from the share of bad votes.  Reviewed documents have the class that the last
    voter, the reviewers, gave them.  Heuristics err together, so what reviewers say about documents with
    a pattern also counts for the others with it.
    """
    votes = np.arange(3 ** voters)[:, None] // 3 ** np.arange(voters) % 3
    cast = (votes != ABSTAIN).sum(1)

    def with_reviews(bad: np.ndarray) -> np.ndarray:
        return np.choose(votes[:, -1], [bad, 1 - REVIEWED, REVIEWED])

    bad = with_reviews(np.clip((votes == BAD).sum(1) / np.maximum(cast, 1), 0.02, 0.98))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - bad), counts * bad])
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        log = np.tile(np.log(prior)[:, None], (1, len(counts)))
        for voter in range(voters - 1):
            rates = np.stack([weights[:, votes[:, voter] == v].sum(1) for v in (ABSTAIN, GOOD, BAD)], 1)
            rates += [[1, 4, 1], [1, 1, 4]]
            log += np.log(rates / rates.sum(1, keepdims=True))[:, votes[:, voter]]
        bad = with_reviews(1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50))))
    _, good, rejected = counts.reshape(3, -1)
    bad[:len(good)] = (HEURISTICS * bad[:len(good)] + rejected) / (HEURISTICS + good + rejected)
    return bad


def fit(first: np.ndarray, features: np.ndarray, target: np.ndarray, rows: np.ndarray, epochs: int = 6, rate: float = 0.3,
        sparse: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic scorer over the given rows' sets of features, kept sparse by soft thresholds."""
    weights, squares, intercept = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2), 0.0
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(rows), max(1, len(rows) // 64)):
            sizes = first[batch + 1] - first[batch]
            at = features[np.repeat(first[batch] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
            owner = np.repeat(np.arange(len(batch)), sizes)
            score = np.bincount(owner, weights[at], len(batch)) + intercept
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target[batch]) / len(batch)
            used, inverse = np.unique(at, return_inverse=True)
            gradient = np.bincount(inverse, error[owner], len(used))
            squares[used] += gradient ** 2
            step = rate / np.sqrt(squares[used])
            moved = weights[used] - step * gradient
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * sparse, 0)
            intercept -= rate * error.sum()
    return weights, intercept


def _reviewed(votes: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``votes`` (patterns ``form`` and ``tone`` by ``doc_id``) with the reviewers' votes as the last digit of each pattern."""
    if labels is None:
        return votes
    vote = lambda bad, voters: F.when(bad, BAD).when(~bad, GOOD).otherwise(ABSTAIN).cast("long") * 3 ** (voters - 1)
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        vote(F.min("quality") == 0, FORM).alias("_form"), vote(F.max("toxic") == 1, TONE).alias("_tone"))
    return votes.join(known, "doc_id", "left").withColumns(
        {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in ("form", "tone")}).drop("_form", "_tone")


def score_quality(docs: DataFrame, labels: DataFrame | None = None, into: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with a column ``into``: probabilities of bad form and of abuse, and whether to keep the document.

    ``labels`` may hold reviewers' labels of some documents: ``doc_id``, ``quality`` (0 is bad)
    and ``toxic`` (1 is bad).  Votes are counted over all documents; only the scorers are fitted on
    a random sample of about ``sample`` documents, without those on which all voters are silent.

    A document is kept unless one of the probabilities is over one half; both are one half where
    there was nothing to learn from.  NULL and empty texts count as
    bad form by every heuristic.  Repeated rows are judged alike, repeated labels count once, the
    worst of them.  An existing column ``into`` is replaced, others stay as they are; an empty
    table stays empty.
    """
    docs = docs.drop(into)
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id") if "doc_id" in docs.columns else F.lit(None).cast("long").alias("doc_id"), "text")
    patterns = T.StructType([texts.schema["doc_id"]]).add("form", "long").add("tone", "long")

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                form, tone = Measured(part.column("text")).patterns()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(form), pa.array(tone)], ["doc_id", "form", "tone"])

    counts = np.zeros((3 ** TONE, 3 ** FORM), np.int64)
    for form, tone, n in _reviewed(texts.mapInArrow(votes, patterns), labels).groupBy("form", "tone").count().collect():
        counts[tone, form] = n
    targets = posterior(counts.sum(0), FORM), posterior(counts.sum(1), TONE)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                m = Measured(part.column("text"))
                form, tone = m.patterns()
                owners, features = m.features()
                ends = np.searchsorted(owners, np.arange(m.count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(form), pa.array(tone), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(features.astype(np.int32)))], ["doc_id", "form", "tone", "features"])

    chosen = texts.sample(min(1.0, sample / max(1, int(counts.sum()))), seed=3)
    table = _reviewed(chosen.mapInArrow(describe, T.StructType([*patterns, T.StructField("features", T.ArrayType(T.IntegerType()))])),
                      labels).toArrow().sort_by([(c, "ascending") for c in ("doc_id", "form", "tone")]).combine_chunks()
    features = table.column("features").combine_chunks()
    features = features if isinstance(features, pa.ListArray) else pa.concat_arrays(features.chunks or [pa.array([], pa.list_(pa.int32()))])
    first, flat = features.offsets.to_numpy().astype(np.int64), features.values.to_numpy()
    models = spark.sparkContext.broadcast([fit(first, flat, target[pattern], np.flatnonzero(pattern)) for pattern, target in zip(
        (table.column(name).to_numpy() for name in ("form", "tone")), targets)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                m = Measured(part.column("text"))
                owners, features = m.features()
                form, tone = (1 / (1 + np.exp(-np.clip(np.bincount(owners, w[features], m.count) + b, -50, 50)))
                              for w, b in models.value)
                result = pa.StructArray.from_arrays([pa.array(form), pa.array(tone), pa.array((form <= 0.5) & (tone <= 0.5))],
                                                    ["bad_form", "abuse", "kept"])
                yield pa.RecordBatch.from_arrays([*part.columns, result], [*part.schema.names, into])

    kind = T.StructType().add("bad_form", "double").add("abuse", "double").add("kept", "boolean")
    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(into, kind)]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for form and tone of every document, and whether it is good enough to train on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(docs, labels).select("doc_id", "quality.kept", "quality.bad_form", "quality.abuse")
