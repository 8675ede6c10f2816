"""Language-model scores: each word's probability summed over all its segmentations.

A word is a lattice. Its arcs are the pieces of an existing subword vocabulary,
and one arc from end to end for a word that the training texts hold. Forward
recursion in log space adds up every path, so that unseen words still get the
probability of their parts. White space always separates, so the marginal
probability of a document is the product over its words and its end.

Texts of different languages share few words, so word arcs are counted for each
class of text (its language); a document's class is hidden when it is scored,
and its probability is summed over the classes.

Counts cover every word of the corpus and live in a table; only the commonest
words, up to ``COMMON_WORDS``, travel to the tasks, and the rest are joined.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.common import byte_texts, id_share, mix, powers, prefix_hash, stored

#: Most words that are sent to every task; a word takes about 150 bytes there.
COMMON_WORDS = 150_000
#: Pieces of at most SHORT bytes are looked up at every byte at once, the few longer ones by themselves.
SHORT = 12
#: Bytes of words that are summed at once; a longer word is taken alone.
CELLS = 1 << 18
#: Rounds of expectation maximisation for the pieces' probabilities, on all distinct words.
ROUNDS = 4
#: Classes of text with word counts of their own; rarer ones share the last.
CLASSES = 8
#: Weight of a class's own counts beside those of all texts.
OWN = 0.95
#: Share of a seen word's count that goes to the lattice of pieces.
DISCOUNT = 0.6
_END = b""  # the end of a document, as a word
_FLUSH = 200_000


class Lattice:
    """Pieces with log probabilities, looked up by hash for many words at once."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.scores = np.append(scores, -np.inf)
        self.longer = sorted({len(p) for p in pieces if len(p) > SHORT})
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        keys = self._hash(data, ends - [len(p) for p in pieces], ends)
        self.tables, left = [], np.arange(len(pieces))
        for shift in range(0, 44, 4):  # a slot holds one piece; the others try the next table
            if not len(left):
                break
            slot = (keys[left] >> np.uint64(shift)) & np.uint64((1 << 18) - 1)
            _, first = np.unique(slot, return_index=True)
            key, piece = np.zeros(1 << 18, np.uint64), np.full(1 << 18, len(pieces), np.int32)
            key[slot[first]], piece[slot[first]] = keys[left[first]], left[first]
            self.tables.append((np.uint64(shift), key, piece))
            left = np.delete(left, first)

    @staticmethod
    def _hash(data, starts, ends, h=None):
        h = prefix_hash(data) if h is None else h
        return mix((h[ends] - h[starts]) * powers(len(data) + 1)[1][starts])

    def _pieces(self, h: np.ndarray, data: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """The piece of ``n`` bytes at each start; the last score stands for none."""
        key = self._hash(data, starts, starts + n, h)
        piece = np.full(len(starts), len(self.scores) - 1, np.int32)
        for shift, keys, pieces in self.tables:
            slot = (key >> shift) & np.uint64((1 << 18) - 1)
            piece = np.where(keys[slot] == key, pieces[slot], piece)
        return piece

    def _arcs(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The short piece of each length that begins at each byte, and (start, length, piece) of all longer ones.

        ``room`` bytes are left of a byte's word.
        """
        h, out = prefix_hash(data), np.full((SHORT + 1, len(data)), len(self.scores) - 1, np.int32)
        for n in range(1, SHORT + 1):
            starts = np.flatnonzero(room >= n)
            out[n, starts] = self._pieces(h, data, starts, n)
        longer, starts = [np.zeros((3, 0), np.int64)], np.arange(len(data))
        for n in self.longer:
            starts = starts[room[starts] >= n]
            if not len(starts):
                break
            piece = self._pieces(h, data, starts, n)
            found = np.flatnonzero(piece < len(self.scores) - 1)
            longer.append(np.stack([starts[found], np.full(len(found), n), piece[found]]))
        return out, np.concatenate(longer, axis=1)

    def _sum(self, terms: np.ndarray) -> np.ndarray:
        top = terms.max(0)
        safe = np.where(np.isfinite(top), top, 0)
        with np.errstate(divide="ignore"):
            return safe + np.log(np.exp(terms - safe).sum(0))

    def run(self, words: list[bytes], expect: bool = False):
        """Natural log of each word's probability as pieces and, if wanted, the expected count of each piece.

        ``words`` go from long to short.
        """
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)  # the space ends a word, as a piece of its own
        size = np.array([len(w) for w in words]) + 1
        start = np.cumsum(size) - size
        arcs, (at, length, piece) = self._arcs(data, np.repeat(start + size, size) - np.arange(len(data)))
        score = self.scores[arcs]
        width = int(size[0])
        word = np.searchsorted(start, at, "right") - 1
        first = at - start[word]
        last = first + length
        by_first, by_last = ({j: np.flatnonzero(x == j) for j in np.unique(x)} for x in (first, last))
        active = np.searchsorted(-size, -np.arange(width + 1), "right")  # words of at least so many bytes
        forward = np.full((width + 1, len(words)), -np.inf)
        forward[0] = 0
        for j in range(1, width + 1):
            n, lengths = active[j], range(1, min(j, SHORT) + 1)
            forward[j, :n] = self._sum(np.stack([forward[j - k, :n] + score[k, start[:n] + j - k] for k in lengths]))
            if j in by_last:
                k = by_last[j]
                np.logaddexp.at(forward[j], word[k], forward[first[k], word[k]] + self.scores[piece[k]])
        total = forward[size, np.arange(len(words))]
        if not expect:
            return total, None
        backward = np.full((width + SHORT + 1, len(words)), -np.inf)
        backward[size, np.arange(len(words))] = 0
        counts = np.zeros(len(self.scores))
        for j in range(width - 1, -1, -1):
            n = active[j + 1]
            paths = np.stack([backward[j + k, :n] + score[k, start[:n] + j] for k in range(1, SHORT + 1)])
            backward[j, :n] = self._sum(paths)
            share = np.exp(forward[j, :n] + paths - total[:n])
            counts += np.bincount(arcs[1:, start[:n] + j].ravel(), share.ravel(), len(counts))
            if j in by_first:
                k = by_first[j]
                path = backward[last[k], word[k]] + self.scores[piece[k]]
                np.logaddexp.at(backward[j], word[k], path)
                np.add.at(counts, piece[k], np.exp(forward[j, word[k]] + path - total[word[k]]))
        return total, counts[:-1]

    def batches(self, words: list[bytes], expect: bool = False):
        """``run`` over any words in blocks of similar length; yields their positions and the results."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        a = 0
        while a < len(order):
            at = order[a:a + max(1, min(8192, CELLS // (len(words[order[a]]) + 1)))]
            a += len(at)
            yield np.array(at), *self.run([words[i] for i in at], expect)


def vocabulary_pieces(path: str) -> list[bytes]:
    """The lower-cased pieces of a byte-level vocabulary file, commonest first, with every byte and the word end."""
    with open(path, "rb") as f:
        tokens = [base64.b64decode(line.split()[0]).lower().strip() for line in f]
    inside = [t for t in tokens if len(t.split()) == 1]  # no word holds white space
    return list(dict.fromkeys([b" ", *inside, *(bytes([b]) for b in range(256))]))


def _count(batches):
    """(word, class, count in training texts): partial sums; words of other texts come with class -1 and 0."""
    counts: dict[int, Counter] = defaultdict(Counter)

    def flush():
        for kind, words in counts.items():
            n = [0] * len(words) if kind < 0 else [*words.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*words], pa.binary()), pa.array([kind] * len(words), pa.int32()), pa.array(n, pa.int64())],
                ["word", "class", "n"])
        counts.clear()

    for batch in batches:
        for text, kind in zip(byte_texts(batch.column(0)), batch.column(1).to_pylist()):
            counts[kind].update(text.lower().split())
            if kind >= 0:
                counts[kind][_END] += 1
            if sum(map(len, counts.values())) > _FLUSH:
                yield from flush()
    yield from flush()


def _piece_scores(words: DataFrame, pieces: list[bytes]) -> np.ndarray:
    """Log probabilities of the pieces: from their order in the vocabulary, then fitted to distinct words of the corpus."""
    prior = 1 / (np.arange(len(pieces)) + 10.0)
    scores = np.log(prior / prior.sum())
    for _ in range(ROUNDS):

        def expect(batches, scores=scores):
            lattice, total = Lattice(pieces, scores), np.zeros(len(pieces))
            for batch in batches:
                for _, _, counts in lattice.batches(batch.column(0).to_pylist(), True):
                    total += counts
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["piece", "n"])

        found = words.select("word").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        counts = np.full(len(pieces), 0.01)
        for r in found.collect():  # one row for a piece of the vocabulary at most
            counts[r["piece"]] += r["n"]
        scores = np.log(counts / counts.sum())
    return scores


def _class_column(docs: DataFrame, class_col: str) -> tuple[Column, int]:
    """The class of each row as a number, and how many there are."""
    often = [r[0] for r in docs.groupBy(class_col).count().orderBy(F.desc("count"), class_col).limit(CLASSES - 1).collect()]
    kind = F.lit(len(often))
    for i, name in enumerate(often):
        kind = F.when(F.col(class_col).eqNullSafe(F.lit(name)), i).otherwise(kind)
    return kind, len(often) + 1


def score_texts(docs: DataFrame, learn: Column, class_col: str = "lang", vocabulary: str | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, tokens (words and the end), known tokens, ``train_tokens``,
    ``base_score`` (log10, words counted with add-one smoothing) and ``score`` (log10, the lattice).

    ``learn`` marks the rows whose words are counted, by the class in ``class_col``; scoring reads texts
    alone. A null or empty text is its end alone. ``vocabulary`` is a file of byte-level merge ranks.
    Repeated rows count and return as often as they occur.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind, n_kinds = _class_column(docs.filter(learn), class_col)
    texts = docs.select(F.col(text_col).alias("text"), F.when(learn, kind).otherwise(-1).alias("class"))
    kinds = range(n_kinds)
    counted = stored(texts.mapInArrow(_count, "word binary, class int, n long").groupBy("word").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col("class") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in kinds]), "words")
    stats = counted.agg(F.sum("n"), F.count_if(F.col("n") > 0), *[F.sum(f"n{k}") for k in kinds],
                        *[F.sum(F.when(F.length("word") == 0, F.col(f"n{k}"))) for k in kinds]).first()
    n_all, n_words, *rest = [x or 0 for x in stats]
    sizes, texts_of = np.array(rest[:n_kinds], float), np.array(rest[n_kinds:], float)
    pieces = vocabulary_pieces(vocabulary)
    scores = _piece_scores(counted.filter((F.col("n") > 0) & (F.length("word") > 0)), pieces)

    def weigh(batches):
        lattice = Lattice(pieces, scores)
        for batch in batches:
            words = batch.column(0).to_pylist()
            n, *own = [c.to_numpy().astype(float) for c in batch.columns[1:]]
            spelled = np.zeros(len(words))
            for at, total, _ in lattice.batches(words):
                np.add.at(spelled, at, total)
            spelled[[i for i, w in enumerate(words) if w == _END]] = -np.inf
            free = np.log(max(DISCOUNT * n_words, 1) / max(n_all, 1))
            with np.errstate(divide="ignore"):
                anywhere = np.logaddexp(np.log(np.maximum(n - DISCOUNT, 0) / max(n_all, 1)), free + spelled)
                here = [np.logaddexp(np.log(OWN * x / max(size, 1)), np.log(1 - OWN) + anywhere) for x, size in zip(own, sizes)]
            here = [pa.array(np.maximum(x / np.log(10), -1e6)) for x in here]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *here], ["word", "n", *[f"s{k}" for k in kinds]])

    logs = "".join(f", s{k} double" for k in kinds)
    weighed = stored(counted.mapInArrow(weigh, f"word binary, n long{logs}"), "word-scores")
    size, common, least = F.floor(F.log2(F.col("n") + 1) * 8), 0, 0
    for r in weighed.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # some 500 sizes at most
        common += r["count"]
        if common > COMMON_WORDS:
            least = r["size"] + 1
            break
    is_common = (size >= least) | (F.length("word") == 0)
    often = weighed.filter(is_common).toArrow()
    known = often["n"].to_numpy()
    table = np.column_stack([known > 0, np.log10(known + 1), *[often[f"s{k}"].to_numpy() for k in kinds]])
    sent = spark.sparkContext.broadcast((often["word"].to_pylist(), table))
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def add_up(batches):
        """For each text a row with the sums over common words, and one for each other word."""
        (words, table), row = sent.value, TaskContext.get().partitionId() << 40
        place = {w: i for i, w in enumerate(words)}
        table = np.vstack([table, np.zeros(table.shape[1])])  # for the words that are joined later
        for batch in batches:
            sums, lengths, first = np.zeros((len(batch), table.shape[1])), np.zeros(len(batch), np.int64), row
            rare, times, owner = [], [], []
            for i, text in enumerate(byte_texts(batch.column(1))):
                counts = Counter(text.lower().split())
                counts[_END] = 1
                n = np.fromiter(counts.values(), np.int64, len(counts))
                at = np.fromiter((place.get(w, -1) for w in counts), np.int64, len(counts))
                sums[i], lengths[i] = n @ table[at], n.sum()
                other = np.flatnonzero(at < 0)
                if len(other):
                    named = [*counts]
                    rare += [named[k] for k in other]
                    times.append(n[other])
                    owner.append(np.full(len(other), first + i))
            row += len(batch)
            # No word has a space, so the keys of the texts' own rows find nothing and lie anywhere.
            n_rare, own = len(rare), np.arange(first, row)
            zeros = np.zeros((n_rare, table.shape[1]))
            all_sums = np.vstack([sums, zeros])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([own, *owner])), pa.concat_arrays([batch.column(0), pa.nulls(n_rare, batch.column(0).type)]),
                pa.array([b" %d" % k for k in own] + rare, pa.binary()), pa.array(np.concatenate([np.zeros(len(own), np.int64), *times])),
                pa.array(np.concatenate([lengths, np.zeros(n_rare, np.int64)])), *[pa.array(np.ascontiguousarray(c)) for c in all_sums.T],
            ], ["row", "id", "word", "times", "n_tokens", "known", "base", *[f"t{k}" for k in kinds]])

    schema = (f"row long, id {kept.schema['id'].dataType.simpleString()}, word binary, times long, n_tokens long, "
              f"known double, base double{logs.replace(' s', ' t')}")
    parts = kept.mapInArrow(add_up, schema).join(weighed.filter(~is_common), "word", "left")
    times = F.col("times")
    added = lambda column, more: F.sum(F.col(column) + F.coalesce(times * more, F.lit(0.0)))
    whole = parts.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        added("known", (F.col("n") > 0).cast("int")).cast("long").alias("n_known"), added("base", F.log10(F.col("n") + 1)).alias("base"),
        *[added(f"t{k}", F.col(f"s{k}")).alias(f"t{k}") for k in kinds])
    prior = np.log10((texts_of + 0.5) / (texts_of + 0.5).sum())
    by_class = F.array(*[F.col(f"t{k}") + float(prior[k]) for k in kinds])
    top = F.array_max(by_class)
    score = top + F.log10(F.aggregate(by_class, F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - top)))
    return whole.select(
        id_col, "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(n_all + n_words + 1)))).alias("base_score"), score.alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model learned from the documents outside the held-out seventh."""
    held_out = id_share("doc_id", 7) == 2
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
