"""Document quality: fixed base rules and robust multivariate outliers, in built-in functions only.

Four statistics of each text, transformed so that clean texts lie near a normal
distribution, are compared with what is usual for the text's language and source. The
usual centre and scatter are minimum-covariance-determinant estimates: from a median
start, repeated steps keep the three quarters of a group that lie nearest and estimate
again, which lowers the determinant of the scatter each time, so junk can't widen it.
The estimate of a group of few texts is drawn towards that of its language, and this one
towards that of all texts, the more so the fewer they are. A text is rejected by its
Mahalanobis distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import WHITE, WORD, stored

WINDOW = 5
#: Spread, in transformed units, below which a statistic is never held to be unusual: word length, symbols, repeated lines, repeated words.
LEAST_SPREAD = (0.35, 0.04, 0.12, 0.08)
_N = len(LEAST_SPREAD)
_KEPT_SHARE = 0.75
_STEPS = 4
#: A group's surroundings weigh as much in its estimate as so many of its own texts.
_PRIOR_TEXTS = 10
_MOMENTS = [f"m{i}" for i in range(_N)] + [f"c{i}{j}" for i in range(_N) for j in range(i, _N)]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice; ``hashes`` are those of the words."""
    def covered(windows: Column) -> Column:
        def scan(ranked: Column) -> Column:
            same = lambda k, x: (F.get(ranked, k)["h"] == x["h"])
            twice = F.filter(ranked, lambda x, k: F.coalesce(same(k - 1, x), F.lit(False)) | F.coalesce(same(k + 1, x), F.lit(False)))
            state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["i"])), state, lambda s, i: F.struct(
                (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")), lambda s: s["n"])

        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _bind(ranked, scan)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    return F.when(F.size(hashes) > WINDOW, _bind(windows, covered)).otherwise(0)


def statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts of the base rules. Columns with their names are replaced.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (in 5-word windows found twice or more). All 0 for a null text.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        _bind(F.transform(words, lambda w: F.xxhash64(w)), _repeated_words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    words = F.filter(F.split(body, f"[{WHITE}]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    found = df.withColumns({"_w": _bind(words, of_words), "_l": _bind(lines, of_lines), "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long")})
    return found.withColumns({
        **{c: F.col(f"_w.{c}").cast("long") for c in ("n_words", "word_chars", "n_repeat_words")},
        **{c: F.col(f"_l.{c}").cast("long") for c in ("n_lines", "n_dup_lines")}}).drop("_w", "_l")


def base_failed() -> Column:
    """Under 10 words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vector() -> list[Column]:
    """The transformed statistics. Short texts are drawn towards common values, as their shares vary most by chance."""
    angle = lambda part, whole, calm: F.asin(F.sqrt(F.least(F.col(part) / (F.col(whole) + calm), F.lit(1.0))))
    return [(F.col("word_chars") + 165) / (F.col("n_words") + 30), angle("n_symbols", "word_chars", 50),
            angle("n_dup_lines", "n_lines", 5), angle("n_repeat_words", "n_words", 30)]


def _chi_square(x: float, half: int) -> float:
    """Distribution function of chi-square with 2 * ``half`` degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half))


def _quantile(p: float, half: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, half) < p else (low, middle)
    return high


def _distance(points: DataFrame, shape: DataFrame) -> DataFrame:
    """``points`` with the squared Mahalanobis distance ``d`` by forward substitution in the group's Cholesky factor."""
    out = points.join(shape, "group")
    for i in range(_N):
        known = sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return out.withColumn("d", sum((F.col(f"z{i}") ** 2 for i in range(_N)), F.lit(0.0))).select(*points.columns, "d")


def _factor(moments: DataFrame, scale: float) -> DataFrame:
    """Means and Cholesky factor of each group's scatter, times ``scale`` and never narrower than ``LEAST_SPREAD``."""
    out = moments
    for j in range(_N):
        for i in range(j, _N):
            rest = F.col(f"c{j}{i}") * scale - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return stored(out.select("group", *[f"m{i}" for i in range(_N)], *[f"l{i}{j}" for i in range(_N) for j in range(i + 1)]), "scatter")


def _drawn(found: DataFrame, depth: int) -> DataFrame:
    """The estimates of the innermost groups, after each was drawn towards the group ``around`` it, from the outermost inwards."""
    out = found.where("depth = 0")
    own = F.col("n") / (F.col("n") + _PRIOR_TEXTS)
    for d in range(1, depth + 1):
        outer = out.select(F.col("group").alias("around"), *[F.col(c).alias(f"outer_{c}") for c in _MOMENTS])
        out = found.where(F.col("depth") == d).join(outer, "around").select(
            "group", "n", *[(own * F.col(c) + (1 - own) * F.col(f"outer_{c}")).alias(c) for c in _MOMENTS])
    return out


def _estimates(points: DataFrame, depth: int) -> DataFrame:
    """Centre and scatter of each innermost group: a start from medians and quartiles, then concentration steps.

    ``points`` has each text once in each of the groups that it belongs to, all texts being
    the one of ``depth`` 0; a group is named after the one ``around`` it.
    """
    quartiles = points.groupBy("group").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_N)])
    start = quartiles.select("group", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(_N)],
                             *[(((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}")
                               for i in range(_N) for j in range(i, _N)])
    shape = _factor(start, 1.0)
    # The nearest three quarters of normal data look narrower than all of it, by this factor.
    widen = _KEPT_SHARE / _chi_square(_quantile(_KEPT_SHARE, _N // 2), _N // 2 + 1)
    for step in range(_STEPS):
        placed = _distance(points, shape)
        reach = placed.groupBy("group").agg(F.percentile_approx("d", _KEPT_SHARE, 1000).alias("reach"))
        near = placed.join(reach, "group").where("d <= reach")
        found = near.groupBy("group", "around", "depth").agg(
            F.count("*").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(_N)],
            *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(_N) for j in range(i, _N)])
        if step < _STEPS - 1:
            shape = _factor(found, widen)
    return _factor(_drawn(stored(found, "moments"), depth), widen)


def judge(df: DataFrame, id: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("lang", "source"), tail: float = 1e-6) -> DataFrame:
    """Per document: ``id``, the counts of ``statistics``, ``base_failed``, ``distance`` and ``kept``.

    ``kept`` is false for texts that fail the base rules, and for those further out than
    all but a share ``tail`` of normal data. Estimates are made per value of ``by``, null
    being one, and drawn towards those per value of its first columns, so that a verdict
    changes gradually as a group grows. ``distance`` is null where the base rules fail.
    """
    depth = len(by)
    names = [F.to_json(F.struct(F.lit(d).alias("depth"), *[F.col(c).alias(f"k{k}") for k, c in enumerate(by[:d])])) for d in range(depth + 1)]
    groups = F.array(*[F.struct(name.alias("group"), names[max(d - 1, 0)].alias("around"), F.lit(d).alias("depth")) for d, name in enumerate(names)])
    counted = statistics(df.select(F.col(id).alias("id"), F.col(text).alias("text"), groups.alias("groups")), "text").drop("text")
    counted = stored(counted.withColumn("base_failed", base_failed()), "statistics")
    points = stored(counted.where("not base_failed").select("id", "groups", *[x.alias(f"x{i}") for i, x in enumerate(_vector())]), "points")
    numbers = [f"x{i}" for i in range(_N)]
    shape = _estimates(points.select(F.inline("groups"), *numbers), depth)
    found = _distance(points.select("id", F.col("groups")[depth]["group"].alias("group"), *numbers), shape).select("id", F.col("d").alias("distance"))
    limit = _quantile(1 - tail, _N // 2)
    return counted.join(found, "id", "left").select(
        F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept"))
