"""License notices in texts, found by votes on diagonals.

Every run of ``GRAM`` words of a text is hashed and joined to the places of equal
runs in the notice templates.  A copied notice puts many such hits on one
diagonal (place in the text minus place in the template).  A hit only votes if its
words are the template's words.  Votes are counted by diagonal, neighbouring
diagonals merge (a changed word count shifts a copy a little), and a merged span
counts if it repeats enough words and consists mostly of them.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Whole public notices as they stand in source files, by label.
TEMPLATES = {
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "apache": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "gpl": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.""",
    "bsd": """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 4
#: Diagonals this close belong to one copy.
NEAR = 3
#: A copy repeats so many words of its template (or all of them), and they make up this share of it.
LEAST_WORDS, LEAST_SHARE = 16, 0.5
#: Template runs up to this number are broadcast; more are joined by shuffling.
BROADCAST_ROWS = 500_000


def _words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", F.expr(f"regexp_extract_all(text, r'{WORD}', 0)"))


def _grams(texts: DataFrame) -> DataFrame:
    """``place``, ``gram`` (a hash) and ``run`` of every GRAM words of each row."""
    run = ", ".join(f"lower(get(words, place + {i}))" for i in range(GRAM))
    rows = texts.select("*", F.posexplode("words").alias("place", "word")).where(
        f"place + {GRAM} <= size(words)")
    return rows.withColumns({"gram": F.expr(f"xxhash64({run})"),
                             "run": F.expr(f"concat_ws(' ', {run}, '')")}).drop("words", "word", "text")


def known_notices(spark: SparkSession) -> DataFrame:
    """The notices above as a table of ``label`` and ``text``."""
    return spark.createDataFrame(list(TEMPLATES.items()), "label string, text string")


def notice_spans(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Copies of notices: the row's ``key``, ``label``, first and last word, ``share``.

    ``share`` is the part of the template's words that the copy repeats.  Notices
    have sentences in common, so a copy inside another one doesn't count.
    """
    templates = _grams(_words(templates.select("label", "text")).withColumn("size", F.size("words")))
    templates = templates.withColumnsRenamed({"place": "at", "run": "template_run"})
    if templates.count() <= BROADCAST_ROWS:
        templates = F.broadcast(templates)
    # Equal as a prefix means equal here; unlike a join key, it is only read where hashes agree.
    hits = _grams(_words(documents)).join(templates, "gram").where("startswith(template_run, run)")
    diagonals = hits.withColumn("diagonal", F.col("place") - F.col("at")).groupBy(
        "key", "label", "size", "diagonal").agg(
        F.collect_set("at").alias("at"), F.min("place").alias("first"), F.max("place").alias("last"))
    order = Window.partitionBy("key", "label", "size").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > NEAR
    covered = f"flatten(transform(flatten(collect_list(at)), a -> sequence(a, a + {GRAM - 1})))"
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "copy", F.sum("apart").over(order)).groupBy("key", "label", "size", "copy").agg(
        F.expr(f"size(array_distinct({covered}))").alias("same"),
        F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word"))
    copies = merged.where(f"same >= least({LEAST_WORDS}, size) and "
                        f"same >= {LEAST_SHARE} * (last_word - first_word + 1)").select(
        "key", "label", "first_word", "last_word", (F.col("same") / F.col("size")).alias("share"))
    before = Window.partitionBy("key").orderBy(
        "first_word", F.desc("last_word"), F.desc("share"), "label").rowsBetween(
        Window.unboundedPreceding, -1)
    return copies.withColumn("reached", F.max("last_word").over(before)).where(
        "reached is null or reached < last_word").drop("reached")


def find_licenses(documents: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """License phrases and notices of each input row.

    ``templates`` holds whole notices (``label``, ``text``); the common ones by default.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  ``places`` lists where a phrase's words stand (``at``, counted
    from 0, and ``label``), ``notices`` the copies of notices.  A null or empty
    text has neither.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    fits = []
    for phrase, label in PHRASES.items():
        same = " and ".join(f"lower(get(words, i + {k})) = '{word}'"
                            for k, word in enumerate(phrase.split()))
        fits.append(f"when {same} then '{label}'")
    places = f"""case when text rlike '(?i)license' then filter(
        transform(sequence(0, size(words)), i -> named_struct('at', i, 'label', case {' '.join(fits)} end)),
        p -> p.label is not null) else array() end"""
    found = _words(texts).select("doc_id", "key", F.size("words").alias("n_words"),
                                 F.expr(places).alias("places"))
    templates = known_notices(documents.sparkSession) if templates is None else templates
    notices = notice_spans(texts.select("key", "text"), templates).groupBy("key").agg(F.collect_set(
        F.struct("label", "first_word", "last_word", "share")).alias("notices"))
    return found.join(notices, "key", "left").select(
        "doc_id", "n_words", "places", F.expr("coalesce(notices, array())").alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document; the score is 1 for a named license."""
    listed = "array_join(array_sort(array_distinct({})), ',')"
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.expr("cast(array_min(places.at) as long)").alias("first_word"),
        F.expr("cast(array_max(places.at) as long)").alias("last_word"),
        F.expr(listed.format("places.label")).alias("base_labels"),
        F.expr(listed.format("concat(places.label, notices.label)")).alias("labels"),
        F.expr("if(size(places) > 0, 1D, coalesce(array_max(notices.share), 0D))").alias("score"))
