"""Finding licence notices by the Dice coefficient of word pairs."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short notices by which works state their licence, by SPDX identifier.
NOTICES = {
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0-only": ["Licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Released under the 3-Clause BSD License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released under CC0 1.0 Universal."],
}
# The notice that the GNU licences ask for at the head of each file.
GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.")
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "GPL-2.0-or-later": [GNU_HEADER.format(work="program", kind="General", version="2")],
    "GPL-3.0-or-later": [GNU_HEADER.format(work="program", kind="General", version="3")],
    "LGPL-2.1-or-later": [GNU_HEADER.format(work="library", kind="Lesser General", version="2.1")],
    "LGPL-3.0-or-later": [GNU_HEADER.format(work="library", kind="Lesser General", version="3")],
    "AGPL-3.0-or-later": [GNU_HEADER.format(work="program", kind="Affero General", version="3")],
}
TEXTS = Path(__file__).parent / "licence_texts"
THRESHOLD = 0.8


def known_notices() -> dict[str, list[str]]:
    """Short notices, standard headers and full texts, by SPDX identifier."""
    found = {k: [*v] for k, v in NOTICES.items()}
    for licence, headers in HEADERS.items():
        found.setdefault(licence, []).extend(headers)
    for file in sorted(TEXTS.glob("*.txt")):
        found.setdefault(file.stem, []).append(file.read_text(encoding="utf-8"))
    return found


def _pieces(text: Column) -> Column:
    """A text cut before each word: letters and digits in a row, with what follows them."""
    return F.filter(F.split(text, r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])"), lambda p: p.rlike(r"^[\p{L}\p{N}]"))


def _pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    return F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                                lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))


def _words(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _telling(pairs: list[str], ratio: float, threshold: float) -> list[str]:
    """Pairs of a notice of which every passage that is like enough has one: those that tell
    its place, since they occur once, and of these the longest, so the rarest."""
    times = Counter(pairs)
    shared = math.ceil(threshold * (len(times) + len(times) / ratio) / 2 - 1e-9)
    return sorted(times, key=lambda p: (times[p], -len(p), p))[:len(times) - shared + 1]


def _apart(found: Column) -> Column:
    """Of passages in order of their start, the best of those that overlap."""
    def add(done: Column, new: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        clear = (F.size(done) == 0) | (last["stop"] < new["start"])
        better = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(new))
        return F.when(clear, F.concat(done, F.array(new))).when(new["rank"] > last["rank"], better).otherwise(done)

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: dict[str, list[str]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Licence notices in texts: ``doc_id``, ``licence``, ``dice`` and the ``passage``.

    A passage that is like a notice shares one of its telling word pairs.  Where
    a text has such a pair, the words around it are compared with the notice: as
    many as the notice has, and half as many more, each without the ends that
    the notice lacks.  So it doesn't matter what surrounds a notice.  Of
    passages that overlap, the one that shares most with its notice stays (of
    equals, the first licence by name).  Texts that are null, empty or without
    notices give no rows; repeated rows and notices give a row each.
    """
    notices = known_notices() if notices is None else notices
    session = docs.sparkSession
    listed = session.createDataFrame([(k, n) for k, own in sorted(notices.items()) for n in own], "licence string, notice string")
    rows = listed.select("licence", _pairs(_words(F.col("notice"))).alias("pairs")).where(F.size("pairs") > 0).collect()
    rows.sort(key=lambda r: r["licence"])
    whole = F.col(text).cast("string")
    if not rows:
        return docs.select(F.col(doc_id).alias("doc_id"), F.lit("").alias("licence"), F.lit(0.0).alias("dice"),
                           whole.alias("passage")).limit(0)
    # Dice can reach the threshold only if the larger set is at most this many times the smaller.
    ratio = (2 - threshold) / threshold
    spots: dict[str, list[list[int]]] = {}
    for number, row in enumerate(rows):
        telling = set(_telling(row["pairs"], ratio, threshold))
        for place, pair in enumerate(row["pairs"]):
            if pair in telling:
                spots.setdefault(pair, []).append([number, place])
    known = session.createDataFrame([(i, r["licence"], len(r["pairs"]), sorted(set(r["pairs"]))) for i, r in enumerate(rows)],
                                    "number int, licence string, length int, own array<string>")
    telling = F.from_json(F.lit(json.dumps([*spots])), "array<string>")
    places = F.from_json(F.lit(json.dumps([*spots.values()])), "array<array<array<int>>>")

    # Pairs hold letters, digits and a blank only, so they need no escapes.
    listed = ", ".join(f"'{p}'" for p in spots)
    marked = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text")).withColumn("pairs", _pairs(_words(F.col("text")))).where(
        F.expr(f"exists(pairs, p -> p in ({listed}))"))
    marked = marked.select("doc_id", F.monotonically_increasing_id().alias("row"), _pieces(F.col("text")).alias("pieces"))
    marked = marked.withColumn("pairs", _pairs(F.transform("pieces", lambda p: F.lower(F.regexp_extract(p, r"^[\p{L}\p{N}]+", 0)))))
    hits = F.expr(f"filter(transform(pairs, (p, i) -> struct(p as pair, i as at)), h -> h.pair in ({listed}))")
    # Number of the notice and the place where it would start, as one number.
    starts = F.transform(hits, lambda h: F.transform(
        F.get(places, (F.array_position(telling, h["pair"]) - 1).cast("int")),
        lambda s: F.get(s, 0).cast("long") * (1 << 32) + F.greatest(h["at"] - F.get(s, 1), F.lit(0))))
    spread = marked.withColumn("code", F.explode(F.array_distinct(F.flatten(starts)))).withColumns({
        "number": F.shiftright("code", 32).cast("int"), "at": (F.col("code") % (1 << 32)).cast("int")})
    spread = spread.join(F.broadcast(known), "number").withColumn("more", F.explode(F.array(F.lit(0), F.ceil(F.col("length") / 4).cast("int"))))
    spread = spread.withColumn("first", F.greatest(F.col("at") - F.col("more"), F.lit(0)))
    spread = spread.withColumn("window", F.slice("pairs", F.col("first") + 1, F.col("length") + 2 * F.col("more")))
    spread = spread.withColumns({"shared": F.array_intersect("window", "own"), "back": F.array_intersect(F.reverse("window"), "own")})
    spread = spread.where(F.size("shared") >= threshold * F.size("own") / 2).withColumns({
        "start": (F.col("first") + F.array_position("window", F.get("shared", F.lit(0))) - 1).cast("int"),
        "stop": (F.col("first") + F.size("window") - F.array_position(F.reverse("window"), F.get("back", F.lit(0))) + 1).cast("int")})
    within = F.array_distinct(F.slice("pairs", F.col("start") + 1, F.col("stop") - F.col("start")))
    spread = spread.withColumn("dice", 2 * F.size("shared") / (F.size(within) + F.size("own"))).where(F.col("dice") >= threshold)

    passage = F.rtrim(F.regexp_replace(F.array_join(F.slice("pieces", F.col("start") + 1, F.col("stop") - F.col("start") + 1), ""), r"\s+$", ""))
    rank = F.struct((F.col("dice") * F.size("shared")).alias("like"), (-F.col("number")).alias("before"))
    found = spread.select("doc_id", "row", "licence", F.struct("start", "stop", rank.alias("rank"), "licence", "dice", passage.alias("passage")).alias("found"))
    # First within a licence, so that a shifted passage can't hide the notice before it.
    own = found.groupBy("row", "licence").agg(F.first("doc_id").alias("doc_id"), _apart(F.array_sort(F.collect_list("found"))).alias("found"))
    best = own.groupBy("row").agg(F.first("doc_id").alias("doc_id"), _apart(F.array_sort(F.flatten(F.collect_list("found")))).alias("found"))
    return best.select("doc_id", F.inline("found")).select("doc_id", "licence", "dice", "passage")
