"""Personal data: exact rules plus a semi-Markov conditional random field.

The rules find e-mail and IP addresses, card numbers and international phone numbers.
The field looks at the same text for what rules miss, such as access keys, passwords
and national phone numbers. It scores whole spans of up to ``LONGEST`` atoms, so a
feature can describe the complete candidate (its shape, digit count, checksum, the word
before it), and a dynamic program picks the best cut of the text into entities and
single outside atoms, boundaries and kinds together. Its weights are fitted by maximum
likelihood on written-out examples of each kind and of harmless numbers.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from .frames import map_columns

KINDS = ("email", "ip", "card", "phone", "secret")
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType()), StructField("by_rule", BooleanType())])
LONGEST = 5
LONGEST_CHARS = 512
_OUTSIDE = len(KINDS)
_WIDTH = 1 << 14

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these can only begin where a run of digits does, so one look behind saves retries inside the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_ATOM = re.compile(r"""[^\s"'()<>\[\]{},;:=|#$&*!?%]+""")
# What stands between a name and its value on the same line, and names whose value is a secret even without a digit.
_SETS = re.compile(r"""[:=](?:[^\S\n]|["':=>#$*!?%])*+""")
_SECRET_NAME = re.compile(r"""(?:passw(?:or)?d|passphrase|pwd|(?<![A-Za-z])(?:access|api|auth|client|private|refresh|secret|session)?(?:key|secret|token))["']?[^\S\n]{0,8}\Z""", re.I)
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[x] for x in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join([x for x in text if "0" <= x <= "9"])


def _emails(text: str) -> list[tuple[int, int]]:
    """Local part, ``@`` and dotted domain, found from each ``@`` outwards in linear time."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the exact rules by kind, then start; leftmost and without overlap within a kind."""
    found = [("email", *x) for x in _emails(text)]
    if not _SIGN.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _shape(span: str) -> str:
    kinds = "".join(["9" if x.isdigit() else "A" if x.isupper() else "a" if x.isalpha() else x for x in span[:80]])
    return re.sub(r"(.)\1+", r"\1", kinds)


def named_secrets(text: str) -> set[int]:
    """Where values begin that follow a name such as password, token or key and ``=`` or ``:``."""
    return {m.end() for m in _SETS.finditer(text) if _SECRET_NAME.search(text, max(0, m.start() - 32), m.start())}


def _features(text: str, atoms: list[tuple[int, int]], i: int, j: int, named: set[int]) -> list[int]:
    """Hashed features of the whole span from atom ``i`` to before atom ``j``."""
    start, end = atoms[i][0], atoms[j - 1][1]
    span = text[start:end]
    digits, shape = _digits(span), _shape(span)
    alone = span.isascii() and span.isalnum()
    before = text[atoms[i - 1][1]:start].strip() if i else ""
    word = text[slice(*atoms[i - 1])].lower() if i else ""
    jumps = sum(a.isdigit() != b.isdigit() for a, b in zip(span[:80], span[1:80]))
    facts = (
        "bias", f"atoms {j - i}", f"shape {shape if len(shape) < 12 else 'long'}", f"length {min(len(span) // 4, 12)}",
        f"digits {min(len(digits), 20)}", f"jumps {min(jumps, 8)} {alone}",
        f"even {alone and len(span) >= 16} {span.isupper()} {span.islower()}",
        f"luhn {13 <= len(digits) <= 19 and luhn(digits)} {len(span) - len(digits) < 5}",
        f"after {word if word.isalpha() and len(word) < 12 else ''}", f"set {'=' in before or ':' in before} {alone and len(span) >= 8}",
        f"named {word[-3:] if start in named else ''} {bool(digits)} {(len(span) >= 5) + (len(span) >= 8)}",
    )
    return [crc32(x.encode()) % _WIDTH for x in facts]


class SpanField:
    """Semi-Markov conditional random field over the atoms of a window of text."""

    def __init__(self) -> None:
        self.weights = np.zeros((_WIDTH, _OUTSIDE + 1))

    def _lattice(self, text: str, atoms: list[tuple[int, int]], named: set[int]):
        """Candidate spans by end atom, their features and their score under each kind.

        Only single atoms may be outside; an entity needs a digit or an ``@``, but for a secret that begins at one of ``named``.
        """
        spans = [(i, j) for j in range(1, len(atoms) + 1) for i in range(max(0, j - LONGEST), j)
                 if j - i == 1 or atoms[j - 1][1] - atoms[i][0] <= LONGEST_CHARS]
        features = np.array([_features(text, atoms, i, j, named) for i, j in spans])
        scores = self.weights[features].sum(1)
        for k, (i, j) in enumerate(spans):
            if j - i > 1:
                scores[k, _OUTSIDE] = -np.inf
            if not _SIGN.search(text, atoms[i][0], atoms[j - 1][1]):
                scores[k, :_OUTSIDE - (atoms[i][0] in named)] = -np.inf
        return spans, features, scores

    def learn(self, text: str, atoms: list[tuple[int, int]], truth: set[tuple[int, int, int]], rate: float) -> None:
        """One step up the gradient of the log-likelihood of ``truth`` (spans with kinds)."""
        spans, features, scores = self._lattice(text, atoms, named_secrets(text))
        n = len(atoms)
        any_kind = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0.0
        for k, (i, j) in enumerate(spans):
            forward[j] = np.logaddexp(forward[j], forward[i] + any_kind[k])
        for k in range(len(spans) - 1, -1, -1):
            i, j = spans[k]
            backward[i] = np.logaddexp(backward[i], backward[j] + any_kind[k])
        ends = np.array(spans)
        step = -np.exp(forward[ends[:, :1]] + scores + backward[ends[:, 1:]] - forward[n])
        for k, (i, j) in enumerate(spans):
            for kind in range(_OUTSIDE + 1):
                if (i, j, kind) in truth:
                    step[k, kind] += 1
        np.add.at(self.weights, features, rate * step[:, None, :])

    def best(self, text: str, atoms: list[tuple[int, int]], named: set[int]) -> list[tuple[int, int, int]]:
        """Entities of the best cut: first atom, atom after the last, kind."""
        spans, _, scores = self._lattice(text, atoms, named)
        kinds, top = scores.argmax(1), scores.max(1)
        total = [0.0] + [-np.inf] * len(atoms)
        came: list[tuple[int, int]] = [(0, 0)] * (len(atoms) + 1)
        for (i, j), kind, score in zip(spans, kinds.tolist(), top.tolist()):
            if total[i] + score > total[j]:
                total[j], came[j] = total[i] + score, (i, kind)
        found, j = [], len(atoms)
        while j:
            i, kind = came[j]
            if kind != _OUTSIDE:
                found.append((i, j, kind))
            j = i
        return found[::-1]


def atoms_of(text: str) -> list[tuple[int, int]]:
    """Runs without white space, brackets, quotes and the like, less full stops at their ends."""
    found = []
    for m in _ATOM.finditer(text):
        start, end = m.span()
        while end > start + 1 and text[end - 1] in ".-":
            end -= 1
        found.append((start, end))
    return found


def _examples(n: int, rng: random.Random):
    """Invented windows: words around one entity, or around a number that is none."""
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    pick = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    word = lambda: pick("abcdefghiklmnoprstuvw", 1, 11)

    def card() -> str:
        body = "4" + number(14)
        body += next(x for x in "0123456789" if luhn(body + x))
        return rng.choice([body, " ".join(re.findall("....", body)), "-".join(re.findall("....", body))])

    def secret() -> str:
        name = rng.choice(["password", "passwd", "token", "secret", "key", "apikey", "pwd"])
        value = rng.choice([lambda: pick("0123456789abcdef", 16, 44), lambda: pick("ABCDEFGHJKLMNPQRSTUVWXYZ234567", 16, 24) + "7",
                            lambda: "AKIA" + pick("ABCDEFGHJKLMNPQRSTUVWXYZ234567", 15, 15) + "4"])()
        value += "" if _SIGN.search(value) else "5"
        if rng.random() < 0.5:  # letters only, which just the name before them tells from a word
            value = rng.choice([*[lambda: pick("abcdefghijklmnopqrstuvwxyz", *((5, 9) if name[0] == "p" and rng.random() < 0.7 else (8, 24)))] * 2, lambda: pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 12, 32),
                                lambda: pick("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 8, 40)])()
            return rng.choice([f"{name}=\0{value}", f'{name} = "\0{value}"\0', f"{name}: \0{value}"])
        return rng.choice([f"{name}=\0{value}", f'{name} = "\0{value}"\0', f"{name}: \0{value}", f"\0{value}"])

    made = {
        "email": lambda: f"{word()}.{number(2)}@{word()}.{word()}.com",
        "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice(["+1 (%s) %s-%s", "(%s) %s-%s", "%s-%s-%s", "+44 %s %s %s"]) % (number(3), number(3), number(4)),
        "secret": secret,
    }
    harmless = [lambda: number(rng.randint(1, 6)), lambda: f"{rng.randint(0, 30)}.{rng.randint(0, 9)}", lambda: f"{number(4)}-{number(2)}-{number(2)}",
                lambda: f"{number(2)}.{number(2)}.{number(4)}", lambda: f"{number(2)}:{number(2)}", lambda: f"{word()}{number(1)}", lambda: f"v{number(1)}.{number(1)}.{number(2)}",
                lambda: number(rng.randint(7, 20)), lambda: f"{word().upper()}-{number(3)}", lambda: f"{number(1)},{number(3)},{number(3)}",
                lambda: f"{number(4)} {number(4)}", lambda: f"{number(3)} {number(2)} {number(4)}", lambda: f"@{word()}", lambda: f"{word()}={number(3)}",
                lambda: f"{word()}@{word()}", lambda: f"{number(3)}-{number(1)}-{number(5)}-{number(2)}",
                lambda: f"{rng.choice(['key', 'secret', 'token'])}: {pick('abcdefghiklmnoprstuvw', 1, 7)} {word()}",
                lambda: f"{rng.choice(['password', 'pwd'])}: {pick('abcdefghiklmnoprstuvw', 1, 4)}"]
    for k in range(n):
        left = "".join(word() + rng.choice([" ", " ", ", ", ". "]) for _ in range(rng.randint(0, 3)))
        right = "".join(rng.choice([" ", " ", ", ", ". "]) + word() for _ in range(rng.randint(0, 4)))
        kind = rng.choice(KINDS) if k % 2 else None
        middle = made[kind]() if kind else rng.choice(harmless)()
        first, *rest = middle.split("\0")
        before, entity, after = (first, rest[0], "".join(rest[1:])) if rest else ("", first, "")
        if entity.endswith('"'):
            entity, after = entity[:-1], '"' + after
        start = len(left + before)
        yield left + before + entity + after + right, (start, start + len(entity), kind)


@lru_cache(1)
def fitted(examples: int = 3000, seed: int = 11) -> SpanField:
    """The field after one pass over ``examples`` invented windows; a second or two."""
    field = SpanField()
    for n, (text, (start, end, kind)) in enumerate(_examples(examples, random.Random(seed))):
        atoms = atoms_of(text)
        inside = [k for k, (a, b) in enumerate(atoms) if a >= start - 1 and b <= end] if kind else []
        truth = {(k, k + 1, _OUTSIDE) for k in range(len(atoms)) if k not in inside}
        if inside:
            truth.add((inside[0], inside[-1] + 1, KINDS.index(kind)))
        field.learn(text, atoms, truth, 0.5 / (1 + n / 500))
    return field


def field_spans(text: str, field: SpanField) -> list[tuple[str, int, int]]:
    """What the field finds around every atom with a digit or ``@`` or after a secret's name, with two atoms before and four after as context."""
    named = named_secrets(text)
    if not named and not _SIGN.search(text):
        return []
    atoms, found = atoms_of(text), []
    signs = [k for k, (a, b) in enumerate(atoms) if a in named or _SIGN.search(text, a, b)]
    while signs:
        low = max(0, signs[0] - 2)
        n = next((n for n in range(1, len(signs)) if signs[n] - signs[n - 1] > 6), len(signs))
        window = atoms[low:signs[n - 1] + 5]
        found += [(KINDS[kind], window[i][0], window[j - 1][1]) for i, j, kind in field.best(text, window, named)]
        signs = signs[n:]
    return found


def spans_of(text: str | None, field: SpanField) -> list[dict]:
    """All spans by kind as listed in ``KINDS``, then start. Field spans that touch a rule's span are left out."""
    if not text:
        return []
    exact = rule_spans(text)
    taken = sorted((a, b) for _, a, b in exact)
    more, at = [], 0
    reach = 0
    for kind, a, b in sorted(field_spans(text, field), key=lambda x: x[1]):
        while at < len(taken) and taken[at][0] < b:
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= a:
            more.append((kind, a, b))
    spans = [(k, a, b, True) for k, a, b in exact] + [(k, a, b, False) for k, a, b in more]
    return [dict(zip(("kind", "start", "end", "by_rule"), x)) for x in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))]


def find(df: DataFrame, text: str = "text", spans: str = "spans", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) and ``spans``: kind, start and end (exclusive) in code points, ``by_rule``.

    A null or empty text has no spans. A column already named ``spans`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(fitted().weights.astype(np.float32))
    keep = [c for c in (df.columns if keep is None else keep) if c != spans]

    def task():
        field = SpanField()
        field.weights = shared.value

        def work(texts: pa.Array) -> list[list]:
            return [[spans_of(x, field) for x in texts.to_pylist()]]

        return work

    return map_columns(df, [text], keep, [StructField(spans, ArrayType(SPAN))], task)


def masked(text: str, spans: str = "spans"):
    """The column ``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(seen, s):
        fresh = s["start"] >= seen["at"]
        piece = F.substring(F.col(text), seen["at"] + 1, s["start"] - seen["at"])
        return F.struct(F.when(fresh, F.concat(seen["done"], piece, F.lit("<"), s["kind"], F.lit(">"))).otherwise(seen["done"]).alias("done"),
                        F.greatest(seen["at"], s["end"]).alias("at"))

    whole = F.aggregate(ordered, start, step, lambda seen: F.concat(seen["done"], F.substring(F.col(text), seen["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(F.col(text))
