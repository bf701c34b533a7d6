"""Language identification with error-correcting output codes.

Every known language gets a codeword of bits. For each bit, a linear classifier over
hashed byte trigrams tells the languages with a 1 from those with a 0; its weights are
log-odds of trigram frequencies counted over all labelled text. A text's answers are
compared with every codeword: a bit that contradicts a codeword costs the logistic
loss of its margin, weighted by how surely that bit is read in that language. The
codeword with the least loss wins, so single wrong bits do no harm. A text whose lead
over the second codeword is far below what texts of its language and length have, such
as one written in two languages, is flagged as ambiguous.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from .frames import map_columns, pieces

UNDETERMINED = "und"
BUCKET_BITS = 15
# A lead is ambiguous up to this part of its language's median, and for at most this part of the language's labelled texts.
_WEAK_LEAD = 0.25
_WEAK_TEXTS = 0.01
_LEAD_STEPS = 256  # leads are counted in steps of 1 / 256, so that the count is exact however rows are dealt
_MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Bytes of ASCII characters other than letters count as one: space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams of a batch; first and end position of each text's own."""
    lower = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    ends = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = lower.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[:ends[-1]] if data is not None else np.empty(0, np.uint8)
    x = _LETTERS[raw]
    mixed = x[:-2] * _MIXERS[0] + x[1:-1] * _MIXERS[1] + x[2:] * _MIXERS[2]
    return (mixed ^ (mixed >> 15)) * _MIXERS[0] >> np.uint32(32 - BUCKET_BITS), ends[:-1], np.maximum(ends[1:] - 2, ends[:-1])


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` rows of +1 and -1: every split of up to 5 languages, else random splits chosen for distance."""
    if n <= 5:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        return np.where((splits >> np.arange(n)[:, None]) & 1, 1, -1).reshape(n, len(splits))
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    drawn = [rng.choice([-1, 1], (n, bits)) for _ in range(50)]
    return max(drawn, key=lambda m: -np.max(m @ m.T - 2 * bits * np.eye(n)))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, each bit's trigram weights, its weight in each language and the languages' greatest ambiguous leads."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    ties: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * counts.shape[1])
        codes = codewords(len(languages))
        weights = np.array([np.log(share[c > 0].mean(0)) - np.log(share[c < 0].mean(0)) for c in codes.T],
                           np.float32).reshape(codes.shape[1], counts.shape[1])
        trust = np.maximum(codes * (share @ weights.T), 1e-6)  # a language's mean margin on its own text
        return cls(languages, codes, weights, trust / trust.sum(1, keepdims=True) if codes.size else trust, np.zeros(len(languages)))

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Position of each text's language, its score, its lead over the second for the text's length, and whether the text can be told at all."""
        grams, first, end = _trigrams(texts)
        known = np.array(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)) & bool(self.languages)
        length = np.maximum(end - first, 1)
        margins = np.empty((len(texts), len(self.weights)))
        for bit, weight in enumerate(self.weights):
            total = np.concatenate([[0.0], np.cumsum(weight[grams], dtype=np.float64)])
            margins[:, bit] = (total[np.minimum(end, len(grams))] - total[np.minimum(first, len(grams))]) / length
        # Longer texts give surer margins; the root keeps repeated passages from counting in full.
        margins *= np.sqrt(length)[:, None]
        n = len(self.languages)
        loss = np.zeros((len(texts), max(n, 1)))
        for k in range(n):
            loss[:, k] = np.logaddexp(0, -self.codes[k] * margins) @ self.trust[k]
        order = np.argsort(loss, axis=1, kind="stable")
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        score = np.where(known, 1 / chance.sum(1), 0.0)
        lead = np.take_along_axis(loss, order[:, 1:2], 1)[:, 0] - loss.min(1) if n > 1 else np.full(len(texts), np.inf)
        return order[:, 0], score, lead / np.sqrt(length), known

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        first, score, lead, known = self.nearest(texts)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(first, known)]
        return names, score, ~known | (lead <= self.ties[first] if self.languages else True)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams of every labelled row by language, then the leads of the rows told right; rows without text or label teach nothing.

    What reaches the driver is one number per language and bucket or step, whatever the corpus.
    """
    buckets = 1 << BUCKET_BITS
    source = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in pieces(batches):
            grams, first, end = _trigrams(batch.column(0))
            names = batch.column(1).dictionary_encode()
            which = np.repeat(np.array(names.indices), end - first)
            inside = np.ones(len(grams) + 2, bool)
            inside[np.concatenate([end, end + 1])[np.tile(end > first, 2)]] = False
            short = end <= first  # texts under three bytes have no trigram of their own
            for s, e in zip(first[short], np.append(first[1:], len(grams) + 2)[short]):
                inside[s:e] = False
            found = np.bincount(which * buckets + grams[inside[:len(grams)]], minlength=len(names.dictionary) * buckets)
            for name, n in zip(names.dictionary.to_pylist(), found.reshape(-1, buckets)):
                totals[name] = totals.get(name, 0) + n
        for name, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(n[used])], names=["lang", "bucket", "n"])

    rows = (source.mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), buckets))
    counts[np.searchsorted(languages, rows["lang"].to_numpy(str)) if languages else [], rows["bucket"].to_numpy(int)] = rows["n"]
    model = LanguageModel.from_counts(languages, counts)
    return replace(model, ties=_ties(source, model)) if len(languages) > 1 else model


def _ties(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Each language's greatest ambiguous lead, from the labelled texts that the model tells right."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        totals: Counter = Counter()
        for batch in pieces(batches):
            first, _, lead, known = shared.value.nearest(batch.column(0))
            right = known & (np.array(shared.value.languages)[first] == np.array(batch.column(1).to_pylist()))
            totals.update(zip(first[right].tolist(), (lead[right] * _LEAD_STEPS).astype(int).tolist()))
        rows = [(*key, n) for key, n in totals.items()]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], pa.int64()) for k in range(3)], names=["lang", "step", "n"])

    steps = (labelled.mapInArrow(count, "lang long, step long, n long")
             .groupBy("lang", "step").agg(F.sum("n").alias("n")).orderBy("lang", "step").toPandas())
    ties = np.zeros(len(model.languages))
    for k, own in steps.groupby("lang"):
        below = own["n"].cumsum().to_numpy()
        at = lambda share: own["step"].iloc[np.searchsorted(below, share * below[-1], side="right")] / _LEAD_STEPS
        ties[k] = min(_WEAK_LEAD * at(0.5), at(_WEAK_TEXTS))
    return ties


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) with ``lang_pred``, ``score`` and ``ambiguous``.

    A null text, or one without a letter, is ``und`` with score 0 and ambiguous, as is
    every text if the model knows no language. ``ambiguous`` also marks texts that are
    nearly as close to a second language. Equal losses go to the language first by name.
    Columns with these names are replaced.
    """
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    keep = [c for c in (df.columns if keep is None else keep) if c not in {f.name for f in added}]
    shared = df.sparkSession.sparkContext.broadcast(model)  # languages x bits and bits x buckets
    return map_columns(df, [text], keep, added, lambda: lambda texts: list(shared.value.predict(texts)))
