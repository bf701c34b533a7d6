"""Byte-pair encoding through a tokenization automaton, and decoding by its labels.

The merges of a vocabulary are compiled, in order, into a deterministic automaton
whose arcs carry tokens. A state is the token read last, and all arcs that carry one token
lead to the same state. It starts with arcs for single symbols everywhere. The gadget for
the merge of ``a`` and ``b`` takes the arc ``b`` away from state ``a``, puts an arc ``ab``
beside every arc ``a``, and gives the state behind it the arcs of state ``b``. Afterwards
exactly one path spells each string, the one that merging would give. States with equal
arcs, and tokens with equal places, share one row or column of the finished table.

A word is encoded by following table entries from its first symbol to its last, without
replaying merges. Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from .frames import map_columns

# str.split() also cuts at these four control characters, which are not white space.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_KEPT_WORDS = 150_000


@lru_cache(1)
def _byte_symbols() -> list[str]:
    """The printable symbol that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _symbols(word: str) -> str:
    if word.isascii() and word.isprintable():
        return word  # these characters stand for themselves, and a word has no spaces
    symbols = _byte_symbols()
    return "".join([symbols[b] for b in word.encode()])


def _shared_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``table``, and the number of its own for each row."""
    known: dict[bytes, int] = {}
    number = np.array([known.setdefault(row.tobytes(), len(known)) for row in table], np.int32)
    return table[np.unique(number, return_index=True)[1]], number


@dataclass(frozen=True)
class Transitions:
    """Which arcs each state has: a bit for each pair of a state's row and a token's column, by token id."""

    bits: np.ndarray
    row: np.ndarray
    column: np.ndarray


def compile_merges(tokens: dict[str, int], merges: list[tuple[str, str]], end: str) -> Transitions:
    """Build the automaton gadget by gadget. A token that closes a word has a state without arcs."""
    made = {a + b for a, b in merges}
    if len(made) < len(merges):
        raise ValueError("two merges make the same token")
    place = {token: k for k, token in enumerate(x for x in tokens if x not in made)}
    symbols = len(place)
    for a, b in merges:
        place[a + b] = len(place)
    state = {token: k for k, token in enumerate(x for x in place if not (end and x.endswith(end)))}
    # One row of bits per token, a bit for each state that has an arc with it.
    arcs = np.zeros((len(place), -(-max(len(state), 1) // 8)), np.uint8)
    first = np.arange(arcs.shape[1] * 8) < sum(x in state for x in list(place)[:symbols])
    arcs[:symbols] = np.packbits(first, bitorder="little")
    for n, (a, b) in enumerate(merges, symbols):
        if b in state:
            (old, old_bit), (new, new_bit) = divmod(state[b], 8), divmod(state[a + b], 8)
            arcs[:n, new] |= (arcs[:n, old] >> old_bit & 1) << new_bit
        at, bit = divmod(state[a], 8)
        arcs[place[b], at] &= 255 - (1 << bit)
        arcs[n] = arcs[place[a]]
    by_token, column = _shared_rows(arcs)
    by_state, row = _shared_rows(np.packbits(np.unpackbits(by_token, axis=1, bitorder="little").T[:len(state)], axis=1))
    size = max(tokens.values(), default=-1) + 1
    found = Transitions(by_state, np.full(size, -1, np.int32), np.zeros(size, np.int32))
    found.column[[tokens[x] for x in place]] = column
    found.row[[tokens[x] for x in state]] = row
    return found


class Automaton:
    """Follows the compiled transitions.

    ``spelling`` leads symbol by symbol to the tokens that a string may continue with:
    under ``""`` the one inside a word, under the end mark the one that closes it.
    """

    def __init__(self, tokens: dict[str, int], end: str, table: Transitions):
        self.end = end or "end"
        self.bits = [row.tobytes() for row in table.bits]
        self.row = table.row.tolist()
        self.place = [(c >> 3, 128 >> (c & 7)) for c in table.column.tolist()]
        self.spelling: dict = {}
        for token, i in tokens.items():
            closes = end and token.endswith(end)
            node = self.spelling
            for symbol in token.removesuffix(end) if closes else token:
                node = node.setdefault(symbol, {})
            node[self.end if closes else ""] = i
            if not end:
                node[self.end] = i

    def _onward(self, symbols: str, at: int) -> list[tuple[int, int]]:
        """Tokens that ``symbols`` may continue with from ``at``, each with its end, the longest last."""
        node, last, found = self.spelling, len(symbols) - 1, []
        for i in range(at, last + 1):
            node = node.get(symbols[i])
            if node is None:
                break
            token = node.get("" if i < last else self.end)
            if token is not None:
                found.append((i + 1, token))
        return found

    def encode(self, symbols: str) -> list[int]:
        """Ids along the path that spells ``symbols`` and the end mark.

        Long arcs are tried first. Only one path leads to each place in the string, so a
        place without a way on is never tried twice.
        """
        n, path, rows, closed = len(symbols), [], [], set()
        ways = [self._onward(symbols, 0)] if n else []
        while ways:
            row, (end, token) = rows[-1] if rows else None, ways[-1].pop() if ways[-1] else (0, -1)
            if token < 0:
                ways.pop()
                if path:
                    closed.add(path.pop()[0])
                    rows.pop()
                continue
            at, bit = self.place[token]
            if end in closed or row is not None and not row[at] & bit:
                continue
            path.append((end, token))
            if end == n:
                return [token for _, token in path]
            rows.append(self.bits[self.row[token]])
            ways.append(self._onward(symbols, end))
        if n:
            raise ValueError(f"the vocabulary can't spell {symbols!r}")
        return []


class Tokenizer:
    """A word-level byte-pair vocabulary read from a ``tokenizers`` JSON description.

    Text is put in NFC and lower case, white space is dropped, words are cut by the
    description's own pattern. Special tokens are recognised in the raw text first.
    """

    def __init__(self, description: str, table: Transitions):
        spec = json.loads(description)
        model = spec["model"]
        kinds = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("only lower-case word vocabularies without a decoder are supported")
        self.automaton = Automaton(model["vocab"], model["end_of_word_suffix"] or "", table)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        labels = [""] * (max(chain(model["vocab"].values(), self.special.values()), default=-1) + 1)
        for token, i in chain(model["vocab"].items(), self.special.items()):
            labels[i] = token
        self.labels = pa.array(labels, pa.string())
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._new: dict[str, tuple[int, ...]] = {}
        self._old: dict[str, tuple[int, ...]] = {}

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a piece without white space. Recent pieces are kept, in two generations of bounded size."""
        ids = self._new.get(chunk)
        if ids is not None:
            return ids
        ids = self._old.get(chunk)
        if ids is None:
            ids = tuple(chain.from_iterable(self.automaton.encode(_symbols(word)) for word in self._words.findall(chunk)))
        if len(chunk) <= 40:
            if len(self._new) >= _KEPT_WORDS:
                self._old, self._new = self._new, {}
            self._new[chunk] = ids
        return ids

    @staticmethod
    def _plain(text: str) -> str:
        # Letters are lowered one by one, so a final sigma gets no form of its own.
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _encode_rare(self, text: str) -> list[int]:
        """Ids of a text that holds special tokens or control characters."""
        out: list[int] = []
        for piece in self._special.split(text) if self._special else [text]:
            if piece in self.special:
                out.append(self.special[piece])
            else:
                for chunk in _SPACE.split(self._plain(piece)):
                    out += self._chunk(chunk)
        return out

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Ids of every text. Each distinct piece of all texts is encoded once."""
        rare = {k: self._encode_rare(x) for k, x in enumerate(texts) if x and (_SEPARATORS.search(x) or any(s in x for s in self.special))}
        words = pc.utf8_split_whitespace(pa.array([self._plain(x) if x and k not in rare else "" for k, x in enumerate(texts)], pa.string()))
        flat = words.flatten().dictionary_encode()
        known = [self._chunk(x) for x in flat.dictionary.to_pylist()]
        sizes, which = np.array([len(x) for x in known], np.int64), flat.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(known), np.int32, int(sizes.sum()))
        begin, taken = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.concatenate([[0], np.cumsum(taken)])
        if ends[-1] >= 2**31:
            raise ValueError("a batch has over 2 billion tokens: lower spark.sql.execution.arrow.maxRecordsPerBatch")
        out = ids[np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], taken)]
        ends = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        if rare:
            rows = [np.array(rare[k], np.int32) if k in rare else out[ends[k]:ends[k + 1]] for k in range(len(texts))]
            out, ends = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The labels of each row's ids, joined by spaces."""
        labels = pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py(), pa.int32()), self.labels.take(ids.flatten()))
        return pc.binary_join(labels, " ")


_built: dict[int, Tokenizer] = {}


def _shared(description) -> Tokenizer:
    """The tokenizer of a broadcast description, built once per Python worker."""
    if description.value[0] not in _built:
        _built.clear()
        _built[description.value[0]] = Tokenizer(*description.value[1:])
    return _built[description.value[0]]


@lru_cache(1)
def _compiled(description: str) -> Transitions:
    model = json.loads(description)["model"]
    merges = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in model["merges"]]
    return compile_merges(model["vocab"], merges, model["end_of_word_suffix"] or "")


def _describe(df: DataFrame, path: str):
    """The description file and its automaton, some 20 MB whatever the corpus, sent to every executor."""
    fs, name = pafs.FileSystem.from_uri(path)
    text = fs.open_input_stream(name).read().decode()
    return df.sparkSession.sparkContext.broadcast((hash(text), text, _compiled(text)))


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) and ``ids``, the token ids of the whole ``text``.

    ``path`` is a tokenizers JSON file. A null or empty text has no tokens; repeated
    rows are encoded each. A column already named ``ids`` is replaced.
    """
    description = _describe(df, path)
    keep = [c for c in (df.columns if keep is None else keep) if c != ids]

    def task():
        model = _shared(description)

        return lambda texts: [model.encode(texts.to_pylist())]

    return map_columns(df, [text], keep, [StructField(ids, ArrayType(IntegerType()))], task)


def decode(df: DataFrame, path: str, ids: str = "ids", text: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) and ``text``, the labels of ``ids`` joined by spaces. No ids: an empty text."""
    description = _describe(df, path)
    keep = [c for c in (df.columns if keep is None else keep) if c != text]

    def task():
        model = _shared(description)
        return lambda rows: [model.decode(rows.fill_null([]))]

    return map_columns(df, [ids], keep, [StructField(text, StringType())], task)
