"""Toxicity of documents and of their sentences, learnt from document labels."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.frames import checkpointed

SENTENCE = re.compile(r"[^.!?\n]+")
PREFIXES = (5, 6, 7)
# Labelled documents that the model is fitted on: at most so many of each label.
SAMPLE_PER_LABEL = 3_000
# Texts over this many characters are scored, but not learnt from.
LONGEST_LEARNT = 50_000
# Likelihood ratio from which a part of words counts as a mark of toxic documents; chance
# alone exceeds it for one in 16,000.
CLEAR_MARK = 16.0
FITTING_STEPS = 60
STEP = 0.1
START_BIAS = -8.0
# Distinct words whose weight one Python worker keeps.
KEPT_WORDS = 200_000


def bare_word(word: str) -> str:
    """``word`` in lower case and without marks around it; empty unless it starts with a letter."""
    word = word.strip("\"'()[]{}<>*#$%&,;:-_").lower()
    return word if word[:1].isalpha() else ""


def word_parts(bare: str) -> set[str]:
    """What a bare word is known by: the word itself and its beginnings, so that
    other forms of a learnt word count too."""
    return {f"{bare}|", *[bare[:n] for n in PREFIXES if len(bare) >= n]} if bare else set()


class SentenceModel(NamedTuple):
    """A sentence's log-odds are ``bias`` plus the weights of its words' parts;
    a document is toxic unless all of its sentences are clean (noisy-or)."""
    bias: float
    marks: dict[str, float]


def marks_of_toxic(sample: DataFrame) -> dict[str, float]:
    """Parts of words that are clearly commoner in the toxic documents of ``sample``
    (``toxic``, ``sentences``), and how much: the logarithm of the ratio of their shares."""
    clean, toxic = (F.count_if(F.col("toxic") == label).cast("double") for label in (0, 1))
    documents = sample.agg(clean.alias("clean"), toxic.alias("toxic")).first()
    seen = (sample.select("toxic", F.explode(F.array_distinct(F.flatten("sentences"))).alias("part"))
            .groupBy("part").agg(clean.alias("clean"), toxic.alias("toxic")))
    share = (F.col("clean") + F.col("toxic")) / (documents.clean + documents.toxic)
    ratio = F.lit(0.0)
    for label in ("clean", "toxic"):
        for count, expected in ((F.col(label), documents[label] * share), (documents[label] - F.col(label), documents[label] * (1 - share))):
            ratio += F.when(count > 0, 2 * count * F.ln(count / expected)).otherwise(0.0)
    lift = F.ln((F.col("toxic") + 0.5) / (documents.toxic + 1)) - F.ln((F.col("clean") + 0.5) / (documents.clean + 1))
    return {r.part: r.lift for r in seen.select("part", lift.alias("lift")).where((ratio > CLEAR_MARK) & (F.col("lift") > 0)).orderBy("part").collect()}


def fit(sentences: pa.ListArray, toxic: np.ndarray, weights: np.ndarray, marks: dict[str, float]) -> SentenceModel:
    """Multiple-instance learning: only documents are labelled, and each is the
    list of its sentences, which hold places in ``marks``.

    Raises the likelihood of the labels under the noisy-or by gradient steps of a
    size of its own for each mark. In a toxic document the gradient
    goes to the sentences that already look worst; in a clean one, to all.

    Only ``marks`` of toxic documents take part, with weights of zero or
    more, so that no harmless word makes up for an insult. They start from their
    share in toxic against clean documents: where one document holds several insults, each keeps a weight
    of its own, even though any of them explains the label.
    """
    v = np.array([*marks.values()])
    bags = sentences.flatten()
    doc = np.repeat(np.arange(len(sentences)), sentences.value_lengths().fill_null(0).to_numpy())
    row, col = np.repeat(np.arange(len(bags)), bags.value_lengths().to_numpy()), bags.flatten().to_numpy()
    b, seen_v, seen_b = START_BIAS, np.full(len(v), 1e-8), 1e-8
    for _ in range(FITTING_STEPS):
        z = b + np.bincount(row, v[col], minlength=len(bags))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(sentences)))
        # d(-log likelihood)/dz: p in a clean document, -p P(clean) / P(toxic) in a toxic one.
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-12), 1.0) * weights
        grad_z = p * pull[doc] / len(sentences)
        grad_v, grad_b = np.bincount(col, grad_z[row], minlength=len(v)), grad_z.sum()
        seen_v += grad_v ** 2
        seen_b += grad_b ** 2
        v = np.maximum(v - STEP / np.sqrt(seen_v) * grad_v, 0)
        b -= STEP / np.sqrt(seen_b) * grad_b
    return SentenceModel(float(b), dict(zip(marks, v.tolist())))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SentenceModel:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``,
    ``toxic`` 0 or 1), at most ``per_label`` documents of each label, picked by a
    hash of their id and up to ``LONGEST_LEARNT`` characters long. Weights restore the labels' true shares. Without labels of
    either kind every sentence is scored as clean. A ``doc_id`` that repeats is
    learnt from once, by its first text in string order."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return SentenceModel(-30.0, {})
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for label in (0, 1)]

    @F.arrow_udf("array<array<string>>")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[sorted({p for w in s.split() for p in word_parts(bare_word(w))}) for s in SENTENCE.findall(t.as_py() or "")]
                            for t in batch], pa.list_(pa.list_(pa.string())))

    # A fixed number of ids, whatever the size of the corpus.
    short = F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_LEARNT
    sample = checkpointed(docs.select("doc_id", "text").where(short).join(F.broadcast(picked[0].union(picked[1])), "doc_id")
                          .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
                          .select("doc_id", "toxic", parts("text").alias("sentences")))
    marks = marks_of_toxic(sample)
    # Of each sentence only its marks reach the driver.
    known = F.array(*map(F.lit, marks)).cast("array<string>")
    places = F.transform("sentences", lambda s: F.transform(F.array_intersect(s, known), lambda m: F.array_position(known, m).cast("int") - 1))
    learnt = sample.select("doc_id", "toxic", places.alias("sentences")).toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    toxic = learnt["toxic"].to_numpy() == 1
    share = shares[1] / (shares[0] + shares[1])
    weights = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    return fit(learnt["sentences"].combine_chunks(), toxic, weights, marks)


class _WordWeights(dict):
    def __init__(self, model: SentenceModel):
        super().__init__()
        self.marks = model.marks
        self.starts = {mark[:PREFIXES[0]] for mark in model.marks}

    def __missing__(self, word: str) -> float:
        if len(self) > KEPT_WORDS:
            self.clear()
        bare = bare_word(word)
        # Most words don't even start like a mark.
        known = f"{bare}|"[:PREFIXES[0]] in self.starts
        weight = self[word] = sum(self.marks.get(p, 0.0) for p in word_parts(bare)) if known else 0.0
        return weight


def toxicity(text: Column | str, model: SentenceModel, offending: float = 0.5) -> Column:
    """``score`` of a text (0 to 1) and ``sentences`` that are toxic with a
    probability of ``offending`` or more: (start, end, score) in code points.
    Texts without a sentence, NULL among them, are as toxic as one neutral sentence."""
    row = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:bigint,end:bigint,score:double>>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = _WordWeights(model)
        for batch in batches:
            yield pa.array([_judge(t.as_py() or "", weight, model.bias, offending) for t in batch], row)

    return judge(text)


def _judge(text: str, weight: _WordWeights, bias: float, offending: float) -> dict:
    spans, odds = [], []
    for sentence in SENTENCE.finditer(text):
        spans.append(sentence.span())
        # A word repeated within a sentence counts once, as in fitting.
        odds.append(sum(map(weight.__getitem__, set(sentence[0].split()))))
    p = 1 / (1 + np.exp(-np.clip(np.array(odds or [0.0]) + bias, -30, 30)))
    score = -np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())
    found = [{"start": spans[i][0], "end": spans[i][1], "score": float(p[i])}
             for i in np.flatnonzero(p >= offending).tolist() if spans]
    return {"score": float(score), "sentences": found}


def toxic_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score`` and the offending ``sentences`` of each row of
    ``docs`` (``doc_id``, ``text``; other columns are not read)."""
    return docs.select("doc_id", toxicity("text", model).alias("found")).select("doc_id", "found.*")
