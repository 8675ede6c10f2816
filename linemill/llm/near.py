"""Near-duplicate documents by an exact Jaccard join with PartEnum signatures.

A document is the set of its five-word shingles. Two sets of similar size that
share at least 80 of 100 shingles differ in few. Cut the space of shingles into
more ranges than that and, wherever the differences fall, the sets agree on
some whole range. So each set signs every range it has shingles in, and sets
with a signature in common are compared. No link is lost:

* Sizes are cut into bands. A set signs for its own band and for the next, in
  which a larger partner may lie.
* Ranges may be empty, and shingles that many documents share say little. A set
  signs its rarer shingles first; if those fill no more ranges than may differ,
  it adds commoner ones, and if need be signs all again in another order. Two linked sets
  either meet before one of them has stopped, or both go on.
* Sets with a common signature form a star around the one that has the fewest
  rare shingles: among many edited copies that is the one nearest to their
  source. All are compared with this centre.
* A member that is not linked with its centre is compared with the closest of
  those that are, by sketches. Only if that fails too, it is compared with every
  member whose sketch allows a link. Groups need no more links than that.

Equal sets count as one throughout, so that copies cost nothing. Signatures
travel in packed arrays, a row for each bucket and task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.common import hashed_set, may_hold, mix, packed, shuffle_partitions, stored, text_chunks, word_hashes

WORDS = 5
#: Links: 100 * common >= PERCENT * all.
PERCENT = 80
#: A shingle that so many of the documents of one batch share counts as common; at most so many are kept.
COMMON_IN_BATCH, MOST_COMMON = 12, 200_000
#: Common shingles are graded by the share of documents that has them.
SHARES = (0.0, 0.002, 0.02)
#: Bits of a set's sketch: the parity of its shingles in each slot. Two sketches differ in no more bits than the sets in shingles.
SKETCH = 2048
#: Members of a star whose sketches are compared with those of as many others at once.
BLOCK = 2048
#: Documents whose signatures a task holds at once.
ROWS = 2500
_U = np.uint64
_ORDER = mix(np.arange(101, 101 + WORDS, dtype=_U)) | _U(1)
_SIZE_BITS = 20  # of a set's id, for its size


def shingle_sets(texts: pa.Array):
    """Yields each text's distinct shingles as sorted 64-bit hashes."""
    for _, data, bounds in text_chunks(texts):
        h, at = word_hashes(data, bounds)
        n = max(len(h) - WORDS + 1, 0)
        windows = mix(sum((h[k:k + n] * _ORDER[k] for k in range(WORDS)), np.zeros(n, _U)))
        for a, b in zip(at, at[1:]):
            if b - a >= WORDS:
                yield np.unique(windows[a:b - WORDS + 1])
            else:  # the whole sequence; its length keeps it apart from longer ones
                yield mix(np.array([(h[a:b] * _ORDER[:b - a]).sum() + _U(b - a)], _U)) if b > a else h[:0]


def set_id(shingles: np.ndarray) -> int:
    """An id that equal sets share; its lowest bits are the size of the set."""
    whole = int(mix(np.array([mix(shingles.copy()).sum()], _U))[0]) if len(shingles) else 0
    return (whole >> _SIZE_BITS + 1 << _SIZE_BITS) | min(len(shingles), (1 << _SIZE_BITS) - 1)


def _size(ids):
    return ids & ((1 << _SIZE_BITS) - 1)


def _bands(most: int = 1 << 40) -> np.ndarray:
    """The first size of each band; a partner of at least 80 in 100 is in the same or the next."""
    first = [1]
    while first[-1] <= most:
        first.append(first[-1] * 100 // PERCENT + 1)
    return np.array(first)


def signatures(shingles: np.ndarray, common: np.ndarray, level: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, int]:
    """The signatures of one set for its own size band and the next, and its number of rare shingles.

    ``level`` grades the common shingles.
    """
    own = int(np.searchsorted(bands, len(shingles), "right")) - 1
    grade = np.zeros(len(shingles), np.int8)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        grade = np.where(common[at] == shingles, level[at], 0)
    out = []
    for band in (own, own + 1):
        largest = int(bands[band + 1]) - 1
        differ = 2 * largest * (100 - PERCENT) // (100 + PERCENT)  # most shingles that only one of two linked sets has
        ranges = differ + 1 + (differ + 4) // 8
        tries = 0
        while True:
            keys = shingles[grade <= tries] if tries <= len(SHARES) else np.sort(mix(shingles + _U(tries)))
            at = ((keys >> _U(32)) * _U(ranges)) >> _U(32)
            first = np.flatnonzero(np.diff(at, prepend=_U(ranges)))
            if len(first):
                label = _U(band << 40 | min(tries, 255) << 32)
                out.append(mix(np.add.reduceat(mix(keys.copy()), first) + mix(at[first] + label)))
            if len(first) > differ:
                break
            tries += 1
    return np.concatenate(out), int(np.count_nonzero(grade == 0))


def _describe(batches):
    """(id, set, shingles) of each document, and the common shingles with their count and no id."""
    for batch in batches:
        sets = list(shingle_sets(batch.column(1)))
        ids = pa.array([set_id(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array([len(s) for s in sets], pa.int64()),
                                          pa.array([False] * len(sets), pa.bool_())], ["id", "set", "n", "common"])
        every = np.concatenate([*sets, np.zeros(0, _U)])
        del sets
        every.sort()
        often = np.unique(every[COMMON_IN_BATCH - 1:][every[COMMON_IN_BATCH - 1:] == every[:len(every) - COMMON_IN_BATCH + 1]])
        count = np.searchsorted(every, often, "right") - np.searchsorted(every, often)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(often), batch.column(0).type), pa.array(often.view(np.int64)),
                                          pa.array(count), pa.array([True] * len(often), pa.bool_())], ["id", "set", "n", "common"])


def _from_bytes(batches, kinds):
    """The arrays of all packed rows of a partition, joined."""
    parts = [[np.zeros(0, k)] for k in kinds]
    for batch in batches:
        for part, column, kind in zip(parts, batch.columns[1:], kinds):
            part += [np.frombuffer(x, kind) for x in column.to_pylist()]
    return [np.concatenate(p) for p in parts]


def _signed(common, level, bands, buckets):
    def sign(batches):
        seen = set()
        for batch in (b.slice(a, ROWS) for b in batches for a in range(0, len(b), ROWS)):
            found, owner, ids, ranks = [np.zeros(0, _U)], [np.zeros(0, np.int32)], [], []
            for s in shingle_sets(batch.column(0)):
                own = set_id(s)
                if len(s) and own not in seen:
                    seen.add(own)
                    mine, rare = signatures(s, common, level, bands)
                    found.append(mine)
                    owner.append(np.full(len(mine), len(ids), np.int32))
                    ids.append(own)
                    ranks.append(min(rare, 0xFFFF))
            found, owner, ids, ranks = np.concatenate(found), np.concatenate(owner), np.array(ids, np.int64), np.array(ranks, np.uint16)
            rows = []
            for bucket, (key, own) in packed((found % _U(buckets)).astype(np.int64), found, owner):
                key, own = np.frombuffer(key, _U), np.frombuffer(own, np.int32)
                used, own = np.unique(own, return_inverse=True)
                # Within a bucket 40 bits tell signatures apart; a rare clash costs one comparison.
                rows.append((bucket, (key >> _U(32)).astype(np.uint32).tobytes(), (key >> _U(24)).astype(np.uint8).tobytes(),
                             own.astype(np.uint16).tobytes(), ids[used].tobytes(), ranks[used].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, [pa.int32()] + [pa.binary()] * 5)],
                ["bucket", "high", "low", "owner", "ids", "ranks"])
    return sign


def _met(buckets):
    """Distinct pairs of a centre and another set that share a signature, packed by bucket."""
    def meet(batches):
        keys, sets, ranks = [np.zeros(0, _U)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)]
        for batch in batches:
            for bucket, high, low, own, ids, rare in zip(*(c.to_pylist() for c in batch.columns)):
                key = (np.frombuffer(high, np.uint32).astype(_U) << _U(8)) | np.frombuffer(low, np.uint8)
                keys.append(key << _U(20) | _U(bucket))
                sets.append(np.frombuffer(ids, np.int64)[np.frombuffer(own, np.uint16)])
                ranks.append(np.frombuffer(rare, np.uint16)[np.frombuffer(own, np.uint16)])
        keys, sets, ranks = np.concatenate(keys), np.concatenate(sets), np.concatenate(ranks)
        order = np.argsort(keys)
        keys, sets, ranks = keys[order], sets[order], ranks[order]
        same = np.diff(keys, prepend=keys[:1] + _U(1)) == 0 if len(keys) else np.zeros(0, bool)
        shared = same | np.append(same[1:], False)
        keys, sets = keys[shared], sets[shared]
        order = np.lexsort((sets, ranks[shared], keys))
        keys, sets = keys[order], sets[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + _U(1)))
        centre = np.repeat(sets[first], np.diff(np.append(first, len(keys))))
        star, member = _distinct(centre[sets != centre], sets[sets != centre])
        rows = [(bucket, *x) for bucket, x in packed((mix(star.astype(_U) + mix(member.astype(_U))) % _U(buckets)).astype(np.int64), star, member)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 3, [pa.int32(), pa.binary(), pa.binary()])],
                                         ["bucket", "a", "b"])
    return meet


def _distinct(a, b):
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    fresh = np.ones(len(a), bool)
    fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[fresh], b[fresh]


def _distinct_pairs(batches):
    a, b = _distinct(*_from_bytes(batches, (np.int64, np.int64)))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _sketch(shingles: np.ndarray) -> bytes:
    return np.packbits((np.bincount((shingles % _U(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).astype(bool)).tobytes()


def _room(a, b, x, y):
    """How far two sets with sketches x and y are from being too different to be linked; below 0 they are not."""
    return (100 - PERCENT) * (_size(a) + _size(b)) - (100 + PERCENT) * np.bitwise_count(x ^ y).sum(-1, dtype=np.int64)


def _could_link(batches):
    """Keeps the pairs whose sketches allow a link; most others go without a look at their shingles."""
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), _U).reshape(len(batch), -1) for i in (2, 3))
        keep = _room(a, b, x, y) >= 0
        yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    left, right = (sets.select(F.col("set").alias(c), F.col(column).alias(f"of_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The linked ones of ``pairs``, by the shingles of both sets."""
    def compare(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    compared = _with_both(pairs, sets, "shingles").mapInArrow(compare, "a long, b long, linked boolean")
    return stored(compared.filter("linked").drop("linked"), "near-links")


def _within_stars(members: DataFrame, sets: DataFrame, closest: bool) -> DataFrame:
    """(star, a, b): each open member a with members b that its sketch allows a link with.

    With ``closest``, b is the closest settled member of each block; otherwise every one.
    Stars with open members alone are looked at, in pairs of blocks of bounded size.
    """
    size = members.groupBy("star").agg(F.count("*").alias("n"), F.bool_and("settled").alias("done")).filter("n > 1 and not done")
    block = F.pmod(F.xxhash64("set"), F.ceil(F.col("n") / BLOCK))
    blocks = stored(members.join(size, "star").join(sets.select("set", "sketch"), "set").groupBy("star", block.alias("block")).agg(
        F.collect_list(F.struct("set", "sketch", "settled")).alias("of")), "near-blocks")
    those = lambda settled: F.filter("of", lambda m: m["settled"] == settled)
    left = blocks.select("star", those(False).alias("left")).filter(F.size("left") > 0)
    right = blocks.select("star", (those(True) if closest else F.col("of")).alias("right")).filter(F.size("right") > 0)

    def near(batches):
        for batch in batches:
            for star, left, right in zip(*batch.columns):
                (a, x), (b, y) = ((m.values.field("set").to_numpy(), np.frombuffer(b"".join(m.values.field("sketch").to_pylist()), _U).reshape(len(m), -1))
                                  for m in (left, right))
                for k in range(0, len(a), 16):
                    some = a[k:k + 16, None]
                    room = np.where(some == b, -1, _room(some, b, x[k:k + 16, None], y))
                    i, j = np.nonzero((room >= 0) & (np.arange(len(b)) == room.argmax(1)[:, None]) if closest else room >= 0)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), star.as_py())), pa.array(some[i, 0]), pa.array(b[j])], ["star", "a", "b"])

    return stored(left.join(right, "star").mapInArrow(near, "star long, a long, b long"), "near-close")


def _links(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets that links within the stars (centre a, member b) connect."""
    close = stored(_with_both(stars, sets, "sketch").mapInArrow(_could_link, "a long, b long"), "near-close")
    central = _linked(close, sets)
    yes = F.lit(True).alias("settled")
    members = stored(stars.join(central.select("a", "b", yes), ["a", "b"], "left").select(
        F.col("a").alias("star"), F.col("b").alias("set"), F.coalesce("settled", F.lit(False)).alias("settled")), "near-members")
    close = _within_stars(members, sets, closest=True)
    second = _linked(close.select("a", "b").distinct(), sets)
    joined = close.join(second, ["a", "b"]).select("star", F.col("a").alias("set"), F.lit(True).alias("joined")).distinct()
    members = members.join(joined, ["star", "set"], "left").select("star", "set", (F.col("settled") | F.col("joined").isNotNull()).alias("settled"))
    others = _within_stars(members, sets, closest=False).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return central.unionByName(second).unionByName(_linked(others.distinct(), sets))


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that links (a, b) lead to, for every node that has a link.

    Turns the neighbours of each node to the smallest of them, first the larger
    and then the smaller ones, until nothing changes; that takes a few rounds.
    """
    edges, before = links.select("a", "b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = stored(small.filter("a != b").distinct(), "near-components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Texts with fewer than five words are one shingle. Null texts and texts
    without words have none and are linked with nothing, not even each other.
    Repeated rows are linked like other copies.
    """
    spark = docs.sparkSession
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = kept.schema["id"].dataType.simpleString()
    described = stored(kept.mapInArrow(_describe, f"id {id_type}, set long, n long, common boolean"), "near-sets")
    known = described.filter("not common").drop("common")
    often = described.filter("common").groupBy("set").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "set").limit(MOST_COMMON)
    often = often.toArrow()
    common, times = often["set"].to_numpy().view(_U), often["n"].to_numpy()
    by = np.argsort(common)
    common, level = common[by], np.searchsorted(np.array(SHARES) * known.count(), times[by], "right").astype(np.int8)
    parts = shuffle_partitions(docs)
    buckets = 2 * parts
    signed = kept.select("text").mapInArrow(_signed(common, level, _bands(), buckets), "bucket int, high binary, low binary, owner binary, ids binary, ranks binary")
    met = signed.repartition(parts, "bucket").mapInArrow(_met(buckets), "bucket int, a binary, b binary")
    stars = stored(met.repartition(parts, "bucket").mapInArrow(_distinct_pairs, "a long, b long"), "near-stars")

    ids = known.filter("n > 0").groupBy("set").agg(F.min("id").alias("id"))
    wanted = stars.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(ids, "set")
    wanted = spark.sparkContext.broadcast(hashed_set(wanted.select(F.xxhash64("id").alias("key")), "key"))

    def shingles(batches):
        """Of the texts that stand for a set with a partner; no text has to be shuffled to find them."""
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column(0).to_numpy().view(_U))))
            found = [(set_id(s), _sketch(s), np.unique((s >> _U(32)).astype(np.uint32)).tobytes()) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 3, [pa.int64(), pa.binary(), pa.binary()])],
                                             ["set", "sketch", "shingles"])

    sets = kept.select(F.xxhash64("id").alias("key"), "text").mapInArrow(shingles, "set long, sketch binary, shingles binary")
    links = _links(stars, stored(sets.dropDuplicates(["set"]), "near-shingles"))
    roots = components(links)
    smallest = ids.join(roots, F.col("set") == F.col("node")).groupBy("root").agg(F.min("id").alias("component_id"))
    of_set = ids.join(roots, F.col("set") == F.col("node"), "left").join(smallest, "root", "left").select(
        "set", F.coalesce("component_id", "id").alias("component_id"))
    return known.join(of_set, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


#: Columns that stand beside those of the documents while copies are dropped.
ROW, FATE = "near copies: row", "near copies: fate"
#: Rows to drop that are few enough to be sent to every task (about 60 MB).
FEW = 500_000


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id, null ids last, and one of several such rows.

    A row is known by its id and 128 bits of hash of its columns (maps aside), so
    ids may repeat or be null. Documents without words all stay.
    """
    values = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2"))
    rows = docs.withColumn(ROW, row)
    found = near_duplicates(rows, ROW, text_col).filter("n_shingles > 0").groupBy(ROW, "component_id").agg(F.count("*").alias("n"))
    fate = F.when(F.col(ROW) != F.col("component_id"), "gone").when(F.col("n") > 1, "repeated")
    fates = stored(found.select(ROW, fate.alias(FATE)).filter(F.col(FATE).isNotNull()), "near-fates")
    judged = rows.join(F.broadcast(fates) if fates.count() <= FEW else fates, ROW, "left")
    one = judged.filter(F.col(FATE) == "repeated").dropDuplicates([ROW])
    return judged.filter(F.col(FATE).isNull()).unionByName(one).select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
