"""Chat formatting: from any known record layout to one marked-up text with a loss mask.

Records come as JSON. The paths of a record's fields, nested ones included, are hashed to
a fingerprint. A fingerprint selects one of the declared layouts, which say where turns,
roles and texts lie, and so turns prompts, instructions and message lists into the same
list of turns. The template marks each turn; control strings inside a text are escaped
so that the formatted text can always be read back exactly.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .frames import map_columns

TURNS = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its conversation.

    ``turns`` is the path of a list whose items hold ``role`` and ``text``; ``single``
    gives paths of texts with a role each, which come before the list.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    single: tuple[tuple[str, str], ...] = ()

    def needed(self) -> set[str]:
        """Field paths that a record must have; a system text and further input are optional."""
        listed = {f"{self.turns}[].{self.text}"} if self.turns else set()
        return listed | {path for role, path in self.single if role != "system" and path != "input"}


LAYOUTS = (
    Layout("message parts", "messages", "role", "content[].text"),
    Layout("messages", "messages", "role", "content", (("system", "system"),)),
    Layout("from and value", "conversations", "from", "value", (("system", "system"),)),
    Layout("turns", "turns", "role", "text", (("system", "system"),)),
    Layout("instruction", single=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("prompt and completion", single=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", single=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("question and answer", single=(("system", "system"), ("user", "question"), ("assistant", "answer"))),
)


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all leaves; list items share the path ``[]``."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(x, f"{at}.{k}" if at else k) for k, x in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(x, at + "[]") for x in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _values(value, path: str) -> list:
    """All values at ``path``, lists walked through."""
    for key in path.split(".") if path else ():
        name, listed = key.removesuffix("[]"), key.endswith("[]")
        value = [x.get(name) for x in value if isinstance(x, dict)] if isinstance(value, list) else [value.get(name)] if isinstance(value, dict) else []
        if listed:
            value = [x for part in value if isinstance(part, list) for x in part]
    return value if isinstance(value, list) else [value]


def _text(values: list) -> str:
    return "".join([x if isinstance(x, str) else json.dumps(x, ensure_ascii=False) for x in values if x is not None])


def to_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Canonical turns. A null text is empty; an absent single text makes no turn; further user texts join with a blank line."""
    turns: list[tuple[str, str]] = []
    for role, path in layout.single:
        text = _text(_values(record, path))
        if text and turns and turns[-1][0] == role:
            turns[-1] = (role, f"{turns[-1][1]}\n\n{text}")
        elif text or path in record and role != "system" and path != "input":
            turns.append((role, text))
    for item in _values(record, layout.turns + "[]") if layout.turns else ():
        role = _text(_values(item, layout.role))
        turns.append((ROLES.get(role, role), _text(_values(item, layout.text))))
    return turns


def escape(text: str) -> str:
    r"""``<|`` becomes ``<\|``, and a run of backslashes already there grows by one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<\\" in text else text


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked text, and where in it the texts to learn from lie (code points, end exclusive)."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    found = re.findall(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}\n", formatted, re.S)
    return [(unescape(role), unescape(text)) for role, text in found]


def format_chats(df: DataFrame, record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) with ``fingerprint``, ``layout``, ``formatted`` and ``loss_spans``.

    The first declared layout whose fields a record has is used. A null record, one that is
    no JSON object, or one of an unknown layout has null in the last three columns.
    Columns with these names are replaced.
    """
    added = [StructField("fingerprint", StringType()), StructField("layout", StringType()),
             StructField("formatted", StringType()), StructField("loss_spans", SPANS)]
    keep = [c for c in (df.columns if keep is None else keep) if c not in {f.name for f in added}]

    def task():
        chosen: dict[str, Layout | None] = {}

        def one(text: str | None) -> tuple:
            try:
                value = json.loads(text) if text else None
            except ValueError:
                value = None
            if not isinstance(value, dict):
                return None, None, None, None
            paths = field_paths(value)
            key = fingerprint(paths)
            if key not in chosen:
                if len(chosen) > 10_000:
                    chosen.clear()
                chosen[key] = next((x for x in LAYOUTS if x.needed() <= paths), None)
            if chosen[key] is None:
                return key, None, None, None
            formatted, spans = format_turns(to_turns(value, chosen[key]))
            return key, chosen[key].name, formatted, [{"start": a, "end": b} for a, b in spans]

        return lambda records: list(zip(*map(one, records.to_pylist()))) or [[]] * 4

    return map_columns(df, [record], keep, added, task)


def read_chats(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) with ``turns`` and ``loss_text``, both read from ``formatted`` and ``loss_spans``."""
    added = [StructField("turns", TURNS), StructField("loss_text", StringType())]
    keep = [c for c in (df.columns if keep is None else keep) if c not in {f.name for f in added}]

    def work(texts: pa.Array, masks: pa.Array) -> list[list]:
        turns, learned = [], []
        for text, spans in zip(texts.to_pylist(), masks.to_pylist()):
            turns.append(None if text is None else [{"role": a, "text": b} for a, b in read_turns(text)])
            learned.append(None if text is None else "".join([unescape(text[s["start"]:s["end"]]) for s in spans or ()]))
        return [turns, learned]

    return map_columns(df, ["formatted", "loss_spans"], keep, added, lambda: work)
