"""Main text of web pages by template deduction.

Pages of one host come from one template. Its tokens are found by how often they occur:
elements (known by their path) and text blocks that have the same occurrence vector over
the host's pages form an equivalence class. Classes of several tokens that appear once a
page, on most pages, are valid; nested in each other they are the template. The slot of
the template that holds the article is extracted, without the parts that are menus,
adverts, forms or comments by name and without text blocks of the template itself.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import pieces, stored

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())
# An opening tag ends an open element of these without an end tag of its own.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, and words in class, id or role, that mark what isn't the article.
_ASIDE_TAGS = frozenset("aside button dialog footer head menu nav select".split()) | _RAW
_ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice popup promo recommended related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe widget""".split())
# Words that may join them in one name, as in site-footer or comment-list; no-sidebar and category-social name something else.
_PLACE_WORDS = frozenset("""area articles bar block bottom box buttons container form icons inner item items left links list main post posts
    primary respond right secondary section site stories top wrap wrapper""".split())
_NEVER_ASIDE = frozenset("article body html main".split())
_FAIR_SHARE = 0.1
_MOST_PAGES = 0.5
_TEMPLATE_TEXT = 0.9
_ENOUGH_PAGES = 10


def _names_aside(name: str) -> bool:
    parts = {x for x in re.split(r"[_-]+", name) if x and not x.isdigit()}
    return bool(parts & _ASIDE_WORDS) and parts <= _ASIDE_WORDS | _PLACE_WORDS


@lru_cache(20_000)
def _signature(tag: str, attributes: str) -> tuple[str, bool]:
    """The element's name in a path, its class words included, and whether its names say that it stands beside the article."""
    names = {x for m in _ATTRIBUTE.finditer(attributes) for x in (m[2] or m[3] or m[4] or "").lower().split()}
    plain = sorted({w for x in names for w in re.split(r"[_-]+", x) if w.isalpha()})
    return ".".join([tag, *plain]), tag not in _NEVER_ASIDE and (tag == "form" or any(map(_names_aside, names)))


class _Regions:
    """Parts of a page that may stand beside the article by their names, each without the parts inside it; 0 is the rest of the page."""

    def __init__(self) -> None:
        self.above, self.chars, self.headlines, self.articles, self.around = [0], [0], [0], [0], [0]

    def open(self, above: int, around: int) -> int:
        """A new part in ``above``, with ``around`` article or main elements about it."""
        for column, value in ((self.above, above), (self.chars, 0), (self.headlines, 0), (self.articles, 0), (self.around, around)):
            column.append(value)
        return len(self.above) - 1

    def kept(self) -> list[bool]:
        """Whether each part belongs to the page's content.

        A part with most of the text is a wrapper, whatever its name, unless the article is
        elsewhere: in an element of its own, or under a headline with a fair share of the text.
        So comments longer than their article still go.
        """
        whole = self.chars.copy()
        for k in range(len(whole) - 1, 0, -1):
            whole[self.above[k]] += whole[k]
        kept = [True] + [False] * (len(whole) - 1)
        chars, headlines, articles = self.chars[0], self.headlines[0], self.articles[0]
        for k in range(1, len(whole)):
            if (kept[self.above[k]] and 2 * whole[k] > whole[0] and articles <= self.around[k]
                    and not (headlines and chars >= _FAIR_SHARE * whole[0])):
                kept[k] = True
                chars, headlines, articles = chars + self.chars[k], headlines + self.headlines[k], articles + self.articles[k]
        return kept


def blocks(html: str) -> list[tuple[str, str | None]]:
    """The page's elements and text in order: ``(path, None)`` where an element opens, ``(path, text)`` for a text block.

    Inline elements belong to their block. What stands beside the article is left out.
    """
    stack: list[tuple[str, str, int]] = []  # tag, path, region; region -1 is left out by its tag
    found: list[tuple[str, str | None, int]] = []
    regions = _Regions()
    text: list[str] = []
    at, end = 0, len(html)

    def flush():
        block = " ".join(unescape_all(text).split())
        text.clear()
        _, path, region = stack[-1] if stack else ("", "", 0)
        if block and region >= 0:
            found.append((path, block, region))
            regions.chars[region] += len(block)

    while at < end:
        m = _TAG.search(html, at)
        text.append(html[at:m.start() if m else end])
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        name, aside = _signature(tag, m[3] or "")
        if tag in _INLINE and not (aside and not m[1]) and not any(x[0] == tag for x in stack[-8:]):
            continue
        flush()
        if m[1]:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            del stack[len(stack) if k is None else k:]
        elif tag in _RAW:
            close = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            at = close.start() if close else end
            stack.append((tag, "", -1))
        elif tag not in _VOID:
            if stack and (stack[-1][0] == "p" and tag not in _INLINE or stack[-1][0] in _CLOSES.get(tag, ())):
                stack.pop()
            _, above, region = stack[-1] if stack else ("", "", 0)
            around = sum(x[0] in ("article", "main") for x in stack) if aside or tag == "header" else 0
            path = f"{above}>{name}" if above else name
            if region < 0 or tag in _ASIDE_TAGS or tag == "header" and not around:
                region = -1
            elif tag == "main":
                region = 0
            elif aside:
                region = regions.open(region, around)
            stack.append((tag, path, region))
            if region >= 0:
                found.append((path, None, region))
                regions.headlines[region] += tag == "h1"
                regions.articles[region] += tag in ("article", "main")
    flush()
    kept = regions.kept()
    return [(path, block) for path, block, region in found if kept[region]]


def unescape_all(parts: list[str]) -> str:
    return "".join([unescape(x) if "&" in x else x for x in parts])


def _text_token(text: str) -> str:
    return "#" + blake2b(text.encode(), digest_size=8).hexdigest()


def _tokens(html: str):
    """Token, occurrences and characters of text in it, for one page."""
    seen, chars = Counter(), defaultdict(int)
    for path, text in blocks(html):
        if text is None:
            seen[path] += 1
        else:
            seen[_text_token(text)] += 1
            while path:
                chars[path] += len(text)
                path = path.rpartition(">")[0]
    return [(token, n, chars[token]) for token, n in seen.items()]


def deduce(tokens: pd.DataFrame) -> tuple[str, list[str]]:
    """The path of the article's slot and the template's own text blocks, from a host's tokens.

    ``tokens`` has token, vector, pages (that have it), most (in one page), chars and total (pages).
    """
    once = tokens[tokens["most"] == 1]
    classes = once.groupby("vector").filter(lambda g: len(g) > 1)
    texts = classes[classes["token"].str.startswith("#") & (classes["total"] >= _ENOUGH_PAGES) & (classes["pages"] >= _TEMPLATE_TEXT * classes["total"])]
    paths = dict(zip(classes["token"], classes["chars"]))
    slot = ""
    while True:
        inner = [(p.rpartition(">")[2].split(".")[0] in ("article", "main"), n, p) for p, n in paths.items()
                 if not p.startswith("#") and p.rpartition(">")[0] == slot and p.rpartition(">")[2].split(".")[0] in _CONTAINERS]
        whole = paths.get(slot, sum(n for _, n, _ in inner))
        semantic, n, best = max(inner, default=(False, 0, ""))
        if not semantic and slot and any(p.startswith(f"{slot}>h1") for p in paths):
            break
        if not best or n < (0.3 if semantic else 0.7) * whole or n == 0:
            break
        slot = best
        if slot.rpartition(">")[2].startswith("article"):
            break
    return slot, sorted(texts["token"])


def article(html: str | None, slot: str, template: set[str]) -> str:
    """Text of ``slot``, or of an article or the whole body where a page lacks it.

    Text of the template is left out, but never from inside an article element: a line that
    closes every article belongs to it.
    """
    found = [(path, text) for path, text in blocks(html or "") if text is not None]
    inside = lambda s: [(path, text) for path, text in found if not s or path == s or path.startswith(s + ">")]
    kept = inside(slot) if slot else []
    if not kept:
        kept = [(p, t) for p, t in found if re.search(r"(^|>)(article|main)\b", p)] or inside("")
    return " ".join([text for path, text in kept if re.search(r"(^|>)article\b", path) or _text_token(text) not in template])


def main_text(df: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text``: the article of every page, blocks joined by a space; empty for a null page or one without text.

    Equal pages count once when a template is deduced. Pages without a host share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = df.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))

    def count(batches):
        for batch in pieces(batches):
            rows = [(h, p, *t) for h, p, x in zip(*[batch.column(i).to_pylist() for i in range(3)]) for t in _tokens(x)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                             names=["host", "page", "token", "n", "chars"])

    tokens = (pages.where("html is not null").select("host", F.xxhash64("html").alias("page"), "html")
              .mapInArrow(count, "host string, page long, token string, n long, chars long")
              .groupBy("host", "token", "page").agg(F.first("n").alias("n"), F.first("chars").alias("chars"))
              .groupBy("host", "token").agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
                                            F.max("n").alias("most"), F.sum("chars").alias("chars")))
    tokens = stored(tokens, "tokens")
    # The element on most pages, as a rule the root, tells how many pages a host has.
    total = tokens.groupBy("host").agg(F.max("pages").alias("total"))
    frequent = tokens.join(total, "host").where((F.col("pages") >= _MOST_PAGES * F.col("total")) & (F.col("most") == 1)
                                                & (~F.col("token").startswith("#") | (F.col("total") >= _ENOUGH_PAGES)))

    def template(group: pd.DataFrame) -> pd.DataFrame:
        slot, texts = deduce(group)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "slot": [slot], "texts": [texts]})

    templates = stored(frequent.groupBy("host").applyInPandas(template, "host string, slot string, texts array<string>"), "templates")

    def extract(batches):
        for batch in pieces(batches):
            slots, texts = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            found = [article(x, slot or "", set(own or ())) for x, slot, own in zip(batch.column(2).to_pylist(), slots, texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["id", "url", "text"])

    kind = df.schema[id].dataType.simpleString()
    return (pages.join(templates, "host", "left").select("id", "url", "html", "slot", "texts")
            .mapInArrow(extract, f"id {kind}, url string, text string").select(F.col("id").alias(id), F.col("url").alias(url), "text"))
