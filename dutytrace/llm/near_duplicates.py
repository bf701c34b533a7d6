"""Exact Jaccard join of documents on their word n-grams, by vertical partitioning.

All n-grams of the corpus stand in one global order, the frequent ones last, which is
cut into fragments. A document is split at the same places, so each fragment holds a
segment of every document, overlaps are counted fragment by fragment, and a pair's
counts are summed to its exact overlap.

Only pairs that can reach the threshold are counted. Two similar sets share an n-gram
among the first of each, and how far along it stands limits the overlap that is still
possible. Documents with equal sets count as one. In a large family of near copies,
everyone is first compared with one central member; afterwards only members that are
still in different components are compared with each other. So a family costs about one
pair per member, yet no link between components can be missed.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .frames import pieces, scratch, stored

ORDER_BITS = 20
TABLE_PARTS = 16
FRAGMENTS = 16
FIRST_FRAGMENTS = 4
MARK_BITS = 23


@dataclass(frozen=True)
class Similarity:
    """Word n-grams of length ``words``; documents link at ``percent`` or more of intersection over union."""

    words: int = 5
    percent: int = 80

    def required(self, total: Column) -> Column:
        """The least overlap of two linked sets whose sizes add up to ``total``."""
        return F.ceil(total * F.lit(self.percent) / F.lit(100 + self.percent))


_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``n`` - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.Array, words: int):
    """For each text, the sorted distinct 64-bit hashes of its word n-grams.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer words has
    their whole sequence as its only element; one without words has none. A word's hash
    is a polynomial of its bytes, read off running sums, so no word is ever cut out.
    """
    for text in texts:
        raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
        space = np.ones(len(raw) + 2, bool)
        space[1:-1] = _SPACE[raw]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            yield np.empty(0, np.uint64)
            continue
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[raw]] * _power_table(len(raw))[:len(raw)], out=sums[1:])
        word = _mix((sums[ends] - sums[starts]) * _power_table(len(raw), True)[starts] + (ends - starts).astype(np.uint64))
        k = min(words, len(word))
        grams = np.full(len(word) - k + 1, k, np.uint64)
        for i in range(k):
            grams = _mix(grams * _POWER + word[i:len(word) - k + 1 + i])
        grams.sort()
        yield grams[np.append(True, grams[1:] != grams[:-1])]


_tables: dict[bool, np.ndarray] = {}


def _power_table(n: int, inverse: bool = False) -> np.ndarray:
    if len(_tables.get(inverse, ())) < n:
        _tables[inverse] = _powers(_INVERSE if inverse else _POWER, max(2 * n, 1 << 16))
    return _tables[inverse]


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame, how: Similarity) -> np.ndarray:
    """How many n-grams fall in each of 2**ORDER_BITS hash buckets, over all documents.

    Tasks count locally. Their tables are cut into parts, each of which is added up by one
    task as it streams in, so only the total, 4 MB whatever the corpus, reaches the driver.
    """
    def count(batches):
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in pieces(batches):
            sets = [_bucket(x) for x in shingle_sets(batch.column(0), how.words)]
            total += np.bincount(np.concatenate([np.empty(0, np.int64), *sets]), minlength=len(total))
        yield parts(dict(enumerate(np.split(total, TABLE_PARTS))))

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + unpacked(counts).astype(np.int64)
        yield parts(sums)

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(counts), np.uint32)

    def parts(tables: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = [zlib.compress(np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes(), 1) for x in tables.values()]
        return pa.RecordBatch.from_arrays([pa.array(tables, pa.int32()), pa.array(counts, pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    tables = docs.select("text").mapInArrow(count, schema).repartition(TABLE_PARTS, "part").mapInArrow(add_up, schema).collect()
    total = np.zeros((TABLE_PARTS, (1 << ORDER_BITS) // TABLE_PARTS), np.uint32)
    for r in tables:
        total[r["part"]] = unpacked(r["counts"])
    return total.ravel()


def _whole(grams: np.ndarray) -> int:
    """A hash that names a whole set."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _named(docs: DataFrame, how: Similarity, folder: str) -> DataFrame:
    """Per document: size and hash of its set."""
    def name(batches):
        for batch in pieces(batches):
            sets = [(len(grams), _whole(grams)) for grams in shingle_sets(batch.column(1), how.words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([x[k] for x in sets], pa.int64()) for k in range(2)]], names=["id", "n", "whole"])

    return stored(docs.mapInArrow(name, "id long, n long, whole long"), "sets", folder)


def _prefixes(docs: DataFrame, how: Similarity) -> DataFrame:
    """Per set: its size, the rarity of its first n-gram and the n-grams that a similar set must meet.

    They are a fifth of all n-grams, so they aren't written but go straight to the shuffle that pairs them.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, how))

    def describe(batches):
        for batch in pieces(batches):
            n, whole, first, prefix = [], [], [], []
            for grams in shingle_sets(batch.column(1), how.words):
                often = frequency.value[_bucket(grams)]
                order = np.lexsort((grams, often))
                reach = len(grams) - -(-len(grams) * how.percent // 100) + 1 if len(grams) else 0
                n.append(len(grams))
                whole.append(_whole(grams))
                first.append(int(often[order[0]]) if len(grams) else 0)
                prefix.append(grams[order[:reach]].view(np.int64))
            ends = np.cumsum([0, *map(len, prefix)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(n, pa.int64()), pa.array(whole, pa.int64()), pa.array(first, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *prefix])))],
                names=["n", "whole", "first", "prefix"])

    return docs.mapInArrow(describe, "n long, whole long, first long, prefix array<long>")


def _place(id: Column) -> Column:
    return F.pmod(id, F.lit(1 << MARK_BITS))


def _marks(wanted: DataFrame) -> DataFrame:
    """The places of the ids in ``wanted`` as a bitmap of 2**MARK_BITS bits, cut into rows: 1 MB whatever the corpus."""
    place = _place(F.col("id"))
    return (wanted.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))


def without(docs: DataFrame, copies: DataFrame, id: str = "doc_id") -> DataFrame:
    """``docs`` without those whose ``id`` is in ``copies``.

    Documents that aren't marked stay where they are; only the others, which are the copies and
    a few more, are moved to be compared by id. ``docs`` must have no columns ``part`` and ``bits``.
    """
    place = _place(F.col(id).cast("long"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marks = F.broadcast(_marks(copies.select(F.col(id).cast("long").alias("id"))))
    near = docs.join(marks, F.bitmap_bucket_number(place) == F.col("part"), "left")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return near.where(~marked).select(docs.columns).union(
        near.where(marked).select(docs.columns).join(copies.select(id), id, "left_anti").select(docs.columns))


def _marked(wanted: DataFrame):
    """A function that tells which of an array of ids are in ``wanted``, and perhaps says so of some others.

    With very many wanted ids it lets more texts through, never fewer.
    """
    parts = _marks(wanted).collect()
    size = 1 << 15  # bits of one part; the first part holds only place 0
    marks = np.zeros((1 << MARK_BITS) + 2 * size, bool)
    for part, bits in parts:
        marks[part * size:(part + 1) * size] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    # Part p holds places (p - 1) * size + 1 to p * size.
    shared = wanted.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def among(ids: np.ndarray) -> np.ndarray:
        at = np.mod(ids, 1 << MARK_BITS)
        at = np.where(at > 0, at + size - 1, 0)
        return (shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)

    return among


def _segments(docs: DataFrame, pairs: DataFrame, fragments: range, how: Similarity, folder: str) -> DataFrame:
    """The n-grams of the documents of ``pairs`` in each of ``fragments`` of the global order, empty ones included.

    ``as_a`` and ``as_b`` tell on which side of pairs a document stands, so a join needn't move the others.
    """
    sides = [_marked(pairs.select(F.col(side).alias("id"))) for side in ("a_id", "b_id")]

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(0).to_numpy()
        return batch.filter(pa.array(sides[0](ids) | sides[1](ids)))

    def cut(batches):
        for batch in pieces(map(choose, batches)):
            ids, part, grams = [], [], []
            for key, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), how.words)):
                borders = np.searchsorted(found >> np.uint64(60), np.arange(FRAGMENTS + 1))
                for f in fragments:
                    ids.append(key)
                    part.append(f)
                    grams.append(found[borders[f]:borders[f + 1]].view(np.int64))
            ends = np.cumsum([0, *map(len, grams)]).astype(np.int32)
            known = np.array(ids, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known), *[pa.array(among(known)) for among in sides], pa.array(part, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *grams])))],
                names=["id", "as_a", "as_b", "fragment", "grams"])

    return stored(docs.mapInArrow(cut, "id long, as_a boolean, as_b boolean, fragment int, grams array<long>"), "segments", folder)


def _linked(pairs: DataFrame, docs: DataFrame, holders: DataFrame, how: Similarity, folder: str) -> DataFrame:
    """Those of ``pairs`` (a, b, na, nb) that reach the threshold: overlaps counted per fragment and summed.

    After the first fragments a pair is dropped if it would miss the threshold even with
    all that is left in common. ``holders`` names one document for each set, so texts
    needn't be moved to the pairs. Sets that many pairs share should stand in ``b``: they are
    joined first, while pairs are short rows, and what follows is dealt by ``a``.
    """
    for side in ("a", "b"):
        pairs = pairs.join(holders.select(F.col("whole").alias(side), F.col("id").alias(f"{side}_id")), side)
    pairs = stored(pairs.select("*", F.lit(0).cast("long").alias("shared"), F.col("na").alias("a_left"), F.col("nb").alias("b_left")), "pairs", folder)
    for fragments in (range(FIRST_FRAGMENTS), range(FIRST_FRAGMENTS, FRAGMENTS)):
        with scratch(docs.sparkSession) as short_lived:
            segments = _segments(docs, pairs, fragments, how, short_lived)
            left = segments.where("as_a").select(F.col("id").alias("a_id"), "fragment", F.col("grams").alias("x"))
            right = segments.where("as_b").select(F.col("id").alias("b_id"), "fragment", F.col("grams").alias("y"))
            counted = pairs.join(right, "b_id").join(left, ["a_id", "fragment"]).groupBy(*pairs.columns).agg(
                F.sum(F.size(F.array_intersect("x", "y"))).alias("s"), F.sum(F.size("x")).alias("x"), F.sum(F.size("y")).alias("y"))
            counted = counted.select("a", "b", "na", "nb", "a_id", "b_id", (F.col("shared") + F.col("s")).alias("shared"),
                                     (F.col("a_left") - F.col("x")).alias("a_left"), (F.col("b_left") - F.col("y")).alias("b_left"))
            enough = F.col("shared") + F.least("a_left", "b_left") >= how.required(F.col("na") + F.col("nb"))
            pairs = stored(counted.where(enough), "linked", folder)
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", how: Similarity = Similarity()) -> DataFrame:
    """Per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to, itself included.

    A null text, or one without words, has no n-grams and is linked with nothing. Equal
    sets are linked. ``id`` must be a unique integer. Sets are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    with scratch(docs.sparkSession) as folder:
        found = _classes(docs, how, folder).select(F.col("id").alias(id), "n_shingles", "component_id")
        return stored(found, "classes")


def _possible(n: str, at: str, c_n: str, c_at: str, how: Similarity) -> Column:
    """Whether two sets of sizes ``n`` and ``c_n`` can link if the first n-gram they share stands at ``at`` and ``c_at``."""
    n, at, c_n, c_at = map(F.col, (n, at, c_n, c_at))
    return F.least(n - at, c_n - c_at) >= how.required(n + c_n)


def _classes(docs: DataFrame, how: Similarity, folder: str) -> DataFrame:
    sets = _named(docs, how, folder)
    holders = stored(sets.where("n > 0").groupBy("whole").agg(F.min("id").alias("id")), "holders", folder)
    heads = _prefixes(docs, how).select("whole", "n", "first", F.posexplode("prefix").alias("at", "gram"))
    # The centre of a family is the member whose rarest n-gram is the most common. It comes first, so one pass over
    # the sorted rows of an n-gram pairs each member with it and drops n-grams that can't link anything.
    w = Window.partitionBy("gram").orderBy(F.desc("first"), F.desc("whole"))
    met = heads.select("*", F.first(F.struct("whole", "n", "at")).over(w).alias("c"), F.lag("whole").over(w).alias("before"),
                       F.lead("whole").over(w).alias("after"), F.row_number().over(w).alias("k"))
    met = met.where((F.col("whole") != F.col("c.whole")) & (F.col("whole") != F.col("before"))
                    & ((F.col("k") > 2) | F.col("after").isNotNull() | _possible("n", "at", "c.n", "c.at", how)))
    met = stored(met.select("gram", "whole", "n", "at", F.col("c.whole").alias("c_whole"), F.col("c.n").alias("c_n"), F.col("c.at").alias("c_at")), "met", folder)

    def pairs(rows: DataFrame) -> DataFrame:
        """Distinct pairs of sets from rows of two sets that share an n-gram."""
        return rows.where(_possible("n", "at", "c_n", "c_at", how)).select(
            F.col("whole").alias("a"), F.col("c_whole").alias("b"), F.col("n").alias("na"), F.col("c_n").alias("nb")).distinct()

    links = _linked(pairs(met), docs, holders, how, folder)
    groups = connected_components(links, folder=folder)
    for side in ("", "c_"):
        known = groups.select(F.col("node").alias(f"{side}whole"), F.col("component").alias(f"{side}known"))
        met = met.join(known, f"{side}whole", "left").withColumn(f"{side}component", F.coalesce(f"{side}known", f"{side}whole")).drop(f"{side}known")
    met = stored(met, "placed", folder)
    # Each pair across components has a member outside the centre's component. Where both are outside, one order is enough.
    far = F.col("component") != F.col("c_component")
    outside = met.where(far).select("gram", "whole", "n", "at", "component")
    members = met.select("gram", "whole", "n", "at", "component", far).union(
        met.select("gram", "c_whole", "c_n", "c_at", "c_component", F.lit(False)).distinct()).toDF("gram", "c_whole", "c_n", "c_at", "c_component", "c_far")
    across = outside.join(members, "gram").where(far & (~F.col("c_far") | (F.col("whole") < F.col("c_whole"))))
    links = links.union(_linked(pairs(across), docs, holders, how, folder))
    groups = connected_components(links, folder=folder)
    known = sets.join(groups, sets["whole"] == groups["node"], "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("component", "whole")).alias("component"))
    least = known.where("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    return known.join(least, "component", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
