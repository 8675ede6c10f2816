"""Licences of files: their own notices, else those of the nearest directory above.

Sentences that speak of licensing are compared with short notices, and comment
blocks, paragraphs and whole files with standard headers and full licence texts,
all by the cosine of their TF-IDF vectors. An SPDX tag names its licence. A file that is a whole licence text, or has the
name of a licence file, speaks for its directory: files below it without a notice of their own inherit the licence of
the nearest one, found by joining directories with their ancestors.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.common import stored

#: Short notices by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause Simplified License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation{which}",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.",
    "You should have received a copy of the GNU {name} along with this program",
)
_GNU_NAMES = {
    "AGPL-3.0": ("Affero General Public License", "3"), "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
_GNU_WHICH = ("; either version {n} of the License, or (at your option) any later version.", "; version {n} of the License.", ", version {n}.")
_GNU_ENDS = (". If not, see <https://www.gnu.org/licenses/>.",
             "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
#: Standard headers of source files by SPDX identifier; those of the GNU licences follow from their names.
HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to '
     "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
     "the Software is furnished to do so, subject to the following conditions:"),
)
#: Full licence texts, in files named by SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
#: Titles of licences without a text of their own there; each shares nearly all words with a text that is there.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License",
    "CC-BY-4.0": "(?:Creative Commons )?Attribution 4.0 International",
    "CC-BY-NC-4.0": "(?:Creative Commons )?Attribution-NonCommercial 4.0 International",
}
#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)(?:^|/)(?:un)?(?:licen[cs]es?|copying|copyright|notice)(?:[._-][^/]*)?$"
#: Least cosine of a notice.
LEAST = 0.6
_MARK = r"(?i)licen[cs]|public domain|copyright|redistribut|permission is hereby"
_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
#: In longer texts a version is one term, which section numbers don't resemble.
_LONG_TERM = r"\bv(?:ersion|\.)?\s*[0-9]+(?:\.[0-9]+)*|" + _TERM
_TAG = r"SPDX-License-Identifier:[\s(]*([A-Za-z0-9.-]+?)(?:-only|-or-later|\+)?(?![A-Za-z0-9.+-])"
_COMMENT = r"/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?m:^[ \t]*(?:#|//|--|;|%).*\n?)++"
#: Lines without letters and digits part paragraphs.
_BREAK = r"\n[^\p{L}\p{N}\n]*(?=\n)"


def _terms(text: Column, pattern: str = _TERM) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(0))


def long_templates() -> list[tuple[str, str]]:
    """(licence, text) of all full texts, then of the standard headers, whole and up to the version."""
    out = [*((p.stem, p.read_text("utf-8")) for p in sorted(TEXTS.glob("*.txt"))), *HEADERS]
    for licence, (name, n) in _GNU_NAMES.items():
        for which in _GNU_WHICH:
            first, *rest = (t.format(name=name, which=which.format(n=n)) for t in _GNU)
            out += [(licence, first), *((licence, " ".join([first, *rest]) + end) for end in _GNU_ENDS)]
    return out


def _weights(spark: SparkSession, templates: list[tuple[str, str]], pattern: str) -> tuple[DataFrame, Column]:
    """(term, idf, in): the term's weight in the unit TF-IDF vector of each template, and the idf of other terms."""
    texts = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, notice string")
    unseen = F.log(F.lit(1.0 + len({licence for licence, _ in templates})))
    tf = texts.select("template", "licence", F.explode(_terms(F.col("notice"), pattern)).alias("term")).groupBy("template", "licence", "term").count()
    df = tf.groupBy("term").agg((unseen - F.log(F.count_distinct("licence"))).alias("idf"))
    w = tf.join(df, "term").withColumn("w", F.col("count") * F.col("idf"))
    weight = F.col("w") / F.sqrt(F.sum(F.col("w") ** 2).over(Window.partitionBy("template")))
    return w.withColumn("weight", weight).groupBy("term", "idf").agg(F.collect_list(F.struct("template", "licence", "weight")).alias("in")), unseen


def _scored(said: DataFrame, templates: list[tuple[str, str]], pattern: str, full: int = 0) -> DataFrame:
    """(row, licence, score, share of the file's words, whole) of each text ``said`` and each template it resembles.

    ``whole`` marks the first ``full`` templates.
    """
    by_term, unseen = _weights(said.sparkSession, templates, pattern)
    terms = said.select("row", "n_terms", F.xxhash64("said").alias("key"), F.explode(_terms(F.col("said"), pattern)).alias("term"))
    tf = terms.groupBy("row", "n_terms", "key", "term").agg(F.count("*").alias("tf"))
    # The templates are a fixed list.
    tf = tf.join(F.broadcast(by_term), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", unseen))
    size = tf.groupBy("row", "n_terms", "key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"), F.sum("tf").alias("n"))
    dots = tf.select("row", "key", "w", F.explode("in").alias("of")).groupBy("row", "key", "of.template", "of.licence").agg(
        F.sum(F.col("w") * F.col("of.weight")).alias("dot")).join(size, ["row", "key"])
    return dots.select("row", "licence", (F.col("dot") / F.col("size")).alias("score"), F.least(F.lit(1.0), F.col("n") / F.col("n_terms")).alias("share"),
                       (F.col("template") < full).alias("whole"))


def _own(files: DataFrame) -> DataFrame:
    """The best notice of each row: (row, licence, score, share of the file's words, whether it is a whole licence text).

    A notice that makes up half of the file comes before those that it quotes.
    """
    text = F.col("text")
    marked = files.filter(text.rlike(_MARK)).withColumn("n_terms", F.size(_terms(text)))
    having = lambda parts: F.filter(parts, lambda s: s.rlike(_MARK))
    sentences = marked.select("row", "n_terms", F.explode(having(F.split("text", r"\n|(?<=[.;!?])\s+"))).alias("said"))
    longer = F.array_distinct(F.concat(F.array(text), having(F.regexp_extract_all(text, F.lit(_COMMENT), F.lit(0))), having(F.split(text, _BREAK))))
    tag = F.regexp_extract("text", _TAG, 1)
    tagged = marked.filter(tag != "").select("row", tag.alias("licence"), F.lit(1.0).alias("score"), (F.lit(5.0) / F.col("n_terms")).alias("share"), F.lit(False).alias("whole"))
    scored = _scored(sentences, list(NOTICES.items()), _TERM).unionByName(
        _scored(marked.select("row", "n_terms", F.explode(longer).alias("said")), long_templates(), _LONG_TERM, len(list(TEXTS.glob("*.txt"))))).unionByName(tagged)
    best = F.min_by(F.struct("licence", "score", "share", "whole"), F.struct(F.col("share") < 0.5, -F.round("score", 9), "licence"))
    own = scored.filter(F.col("score") >= LEAST).groupBy("row").agg(best.alias("b")).select("row", "b.*")
    title = F.coalesce(*[F.when(text.rlike(rf"(?i)^[^\p{{L}}]*{pattern}"), licence) for licence, pattern in TITLES.items()])
    titled = marked.select("row", title.alias("title")).filter("title IS NOT NULL")
    return own.join(titled, "row", "left").withColumn(
        "licence", F.when(F.col("whole") & (F.col("share") >= 0.5), F.coalesce("title", "licence")).otherwise(F.col("licence"))).drop("title")


def scan_licences(files: DataFrame, path_col: str = "path", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``files``: id, licence, score (cosine of its notice) and the directory it is inherited from.

    A file speaks for its directory if half of its terms are the notice, and this is a whole
    licence text or the file is named as a licence file (``LICENSE``, ``COPYING.txt``); among
    several the best score counts, then the first name. Files without notice
    or licensed directory above have nulls, as have null texts; a null path
    inherits nothing. Repeated rows give repeated results.
    """
    rows = stored(files.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                               F.col(text_col).alias("text"), F.regexp_extract(path_col, "^(.*)/", 1).alias("folder"),
                               F.coalesce(F.col(path_col).rlike(LICENCE_FILE), F.lit(False)).alias("named")), "files")
    own = stored(_own(rows), "licences")
    found = rows.select("row", "id", "folder", "named").join(own, "row", "left")
    speaks = found.filter("share >= 0.5 AND (whole OR named)").groupBy("folder").agg(
        F.min_by("licence", F.struct(-F.round("score", 9), "licence")).alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    near = rows.select("folder").distinct().select("folder", F.explode(above).alias("above"))
    near = near.join(speaks.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(
        F.max_by(F.struct("given", "above"), F.length("above")).alias("near"))
    own_or_near = F.col("licence").isNotNull()
    return found.join(near, "folder", "left").select(
        F.col("id").alias(id_col), F.coalesce("licence", "near.given").alias("licence"), "score",
        F.when(~own_or_near, F.col("near.above")).alias("inherited_from"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents, each taken as a file in the directory of its source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_licences(docs.withColumn("path", F.concat_ws("/", "source", "doc_id")))
