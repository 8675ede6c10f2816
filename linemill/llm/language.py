"""Language identification by cross-parsing with suffix automata.

For each language an automaton holds every substring of a sample of labelled
text. A document is parsed against each: from where it stands it takes the
longest match, counts one phrase and goes on behind it. Text of the same
language needs the fewest phrases. Numpy walks many texts and all languages in
step, so a character costs one table look-up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.common import id_share

#: Bounds of the labelled sample: rows for each language, and characters of them that its automaton holds.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 16_000
#: Texts are parsed in runs of so many characters; a cut adds at most one phrase, to every language.
RUN = 1024
#: Letters told apart, by frequency in the sample; rarer ones share a code.
ALPHABET = 62


def _suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions (state, code) -> state, -1 where no substring goes on; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(steps), width), -1, np.int32)
    for state, to in enumerate(steps):
        table[state, list(to)] = list(to.values())
    return table


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)


class Parser:
    """Automata of all languages in one table, and the codes of characters."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        points, counts = np.unique(_letters("".join(samples.values())), return_counts=True)
        letters = [p for p in points[np.argsort(-counts, kind="stable")] if chr(p).isalpha()][:ALPHABET]
        self.codes = np.zeros(0x110000, np.uint8)  # 0: no letter
        self.codes[[i for i in range(0x110000) if chr(i).isalpha()]] = len(letters) + 1
        self.codes[letters] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 2
        tables, self.roots = [], []
        for language in self.languages:
            codes = self.codes[_letters(samples[language])]
            table = _suffix_automaton(codes.tolist(), self.width)
            at = sum(map(len, tables))
            self.roots.append(at)
            tables.append(np.where(table < 0, -1, table + at).astype(np.int32))
        table = np.concatenate(tables) if tables else np.zeros((0, self.width), np.int32)
        owner = np.repeat(np.array(self.roots, np.int32), [len(t) for t in tables])
        # Where a match ends, the next phrase begins with the same character; such steps are stored as ~state.
        again = np.maximum(table[owner], owner[:, None]) if len(owner) else table
        self.steps = np.where(table < 0, ~again, table).ravel().astype(np.int32)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and its number of letters."""
        runs, owner, letters = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            codes = self.codes[_letters(text)]
            codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)] if len(codes) else codes  # one gap between words
            letters[i] = np.count_nonzero(codes)
            for a in range(0, len(codes), RUN):
                runs.append(codes[a:a + RUN])
                owner.append(i)
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        if not runs or not self.languages:
            return total, letters
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        sizes = np.array([len(runs[i]) for i in order])
        grid = np.zeros((RUN, len(runs)), np.uint8)
        for k, i in enumerate(order):
            grid[:sizes[k], k] = runs[i]
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(runs), 1)
        count = np.ones(state.shape, np.int32)
        for t, n in enumerate(active):
            to = self.steps[state[:, :n] * self.width + grid[t, :n]]
            ended = to >> 31  # -1 where a phrase ended
            count[:, :n] -= ended
            state[:, :n] = to ^ ended
        np.add.at(total, np.array(owner)[order], count.T)
        return total, letters


def labelled_sample(docs: DataFrame, lang_col: str, id_col: str, text_col: str) -> dict[str, str]:
    """Up to ``SAMPLE_CHARS`` characters from at most ``SAMPLE_ROWS`` rows of each language, picked by hashed id.

    A row gives a passage from anywhere in its text, without what lies between words.
    """
    passage = SAMPLE_CHARS // 20
    words = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("pick"), F.regexp_replace(text_col, r"[^\p{L}\p{M}]+", " ").alias("words"))
    place = F.pmod("pick", F.greatest(F.length("words") - passage, F.lit(0)) + 1).cast("int") + 1
    rows = words.filter(F.length("words") > 1).select("lang", "pick", F.substring("words", place, F.lit(passage)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text"))
    samples: dict[str, str] = {}
    for r in rows.withColumn("n", rank).filter(F.col("n") <= SAMPLE_ROWS).orderBy("lang", "n").collect():
        text = samples.get(r["lang"], "")
        if len(text) < SAMPLE_CHARS:
            samples[r["lang"]] = (text + " " + r["text"])[:SAMPLE_CHARS]
    return samples


def identify(docs: DataFrame, labelled: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred`` and ``score``.

    The language with the fewest phrases for the text wins, the first name on a
    tie. The score is 1 minus the ratio of its phrases to those of the next
    best, 1 if there is no other. Null texts and texts without a letter are
    ``und`` with score 0, as is everything if no labelled text is given.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(labelled_sample(labelled, lang_col, id_col, text_col))
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def parse(batches):
        parser = Parser(sent.value)
        names = np.array([*parser.languages, "und"], object)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                phrases, letters = parser.phrases([t or "" for t in part.column(1).to_pylist()])
                best = np.full(len(part), len(names) - 1)
                score = np.zeros(len(part))
                if parser.languages:
                    known = letters > 0
                    best[known] = phrases.argmin(1)[known]
                    two = np.sort(np.column_stack([phrases, np.full(len(part), np.iinfo(np.int64).max)]), 1)[:, :2]
                    score[known] = (1 - two[:, 0] / np.maximum(two[:, 1], 1))[known]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                                 ["id", "lang_pred", "score"])

    return kept.mapInArrow(parse, kept.select("id").schema.add("lang_pred", "string").add("score", "double")).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs, held_out = spark.read.parquet(f"{folder}/documents.parquet"), id_share("doc_id", 4) == 2
    found = identify(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
