"""Benchmark decontamination by pigeonhole edit matching.

A copy of a test item with at most *k* edits leaves at least one of *k* + 1
pieces of the item untouched. One automaton finds exact hits of all pieces in a
text, and only around a hit is the edit distance computed, by the bit-parallel
method of Myers.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.tables import read_table

# One edit is allowed for so many characters of an item, so pieces are about as long.
CHARACTERS_PER_EDIT = 16
# Shorter items may be ordinary phrases, so only exact copies between word borders count.
LEAST_CHARACTERS = 32
# Characters of items that are searched for at one time. A larger benchmark takes several passes.
BLOCK_CHARACTERS = 2_000_000


def folded(text: str | None) -> str:
    """The text in lower case with every white space a blank, each character in its place."""
    text = text or ""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def closest_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """The least edit distance of ``pattern`` to any part of ``text`` and the first end of such a part.

    None if the distance exceeds ``most``.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    mask, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance, best = mask, 0, len(pattern), None
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & mask, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & mask, rise & diagonal & mask
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


def pieces_of(item: str) -> tuple[int, list[tuple[int, str]]]:
    """The edits allowed in ``item``, and one piece more than that with the place of each."""
    edits = len(item) // CHARACTERS_PER_EDIT if len(item) >= LEAST_CHARACTERS else 0
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return edits, [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=1)
def _automaton(block: bytes):
    import ahocorasick

    items = pickle.loads(block)
    found = ahocorasick.Automaton()
    for n, (_, item) in enumerate(items):
        for at, piece in pieces_of(item)[1]:
            found.add_word(piece, [*found.get(piece, []), (n, at + len(piece) - 1)])
    found.make_automaton()
    return items, found


def _between_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on over the start or the end of a span."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def leaks_in(text: str | None, items: list[tuple[object, str]], automaton) -> Iterator[tuple[object, int, int, int]]:
    """Each item that is in ``text``: its id, distance, start and end of the closest copy."""
    text = folded(text)
    shifts: dict[int, set[int]] = {}
    for end, hits in automaton.iter(text):
        for n, at in hits:
            shifts.setdefault(n, set()).add(end - at)
    for n, starts in shifts.items():
        item_id, item = items[n]
        if len(item) < LEAST_CHARACTERS:
            start = min((start for start in starts if _between_words(text, start, start + len(item))), default=None)
            if start is not None:
                yield item_id, 0, start, start + len(item)
            continue
        edits, best = len(item) // CHARACTERS_PER_EDIT, None
        done = -len(item)  # a copy that lacks its beginning starts before the text
        for start in sorted(starts):
            if start <= done:
                continue
            # Hits whose copies could overlap this window's are found with it.
            window = max(0, start - edits), start + len(item) + 3 * edits
            done = start + edits
            near = closest_end(item, text[slice(*window)], edits)
            if near and (best is None or near[0] < best[0]):
                best = near[0], window[0] + near[1]
        if best:
            distance, end = best
            back = closest_end(item[::-1], text[max(0, end - len(item) - edits):end][::-1], distance)
            yield item_id, distance, end - back[1], end


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs`` (``doc_id, text``) hold items of ``benchmark`` (``item_id, text``).

    Returns ``doc_id, item_id, distance, start, end``, one row for each document
    and item: the closest copy, the earliest of equals, as a span of characters.
    Case and kinds of white space make no difference. Of items shorter than
    ``LEAST_CHARACTERS`` exact copies are found that neither begin nor end within
    a word; :func:`is_phrase` tells them apart. Null items and short ones without
    a letter or digit are left out; equal items are all reported.
    Documents without a copy, null and empty texts among them, give no row.

    The benchmark is searched for in blocks of bounded size, each in one pass
    over the documents, and no document is shuffled.
    """
    if not {"doc_id", "text"} <= set(docs.columns):
        raise ValueError("documents need the columns doc_id and text")
    kinds = [table.schema[name].dataType.simpleString() for table, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    places = "distance int, start long, end long"

    def as_text(name: str) -> Column:
        # Ids travel as strings: beside a null, pandas would round large numbers.
        return F.col(name).cast("string").alias(name)

    def search(block: bytes):
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items, automaton = _automaton(block)
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"].array, batch["text"].array, strict=True)
                        for leak in leaks_in(text, items, automaton)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "start", "end"])
        return docs.select(as_text("doc_id"), "text").mapInPandas(found, f"doc_id string, item_id string, {places}").select(
            *[F.col(name).cast(kind).alias(name) for name, kind in zip(("doc_id", "item_id"), kinds)], "distance", "start", "end")

    result = docs.sparkSession.createDataFrame([], f"doc_id {kinds[0]}, item_id {kinds[1]}, {places}")
    block, held = [], 0
    for row in benchmark.orderBy("item_id", "text").select(as_text("item_id"), "text").toLocalIterator():
        item = folded(row["text"])
        if len(item) >= LEAST_CHARACTERS or any(c.isalnum() for c in item):
            block.append((row["item_id"], item))
            held += len(item)
        if held >= BLOCK_CHARACTERS:
            result, block, held = result.unionByName(search(pickle.dumps(block))), [], 0
    return result.unionByName(search(pickle.dumps(block))) if block else result


def is_phrase() -> Column:
    """Whether a row of :func:`find_leaks` is a copy of a short item, which is weak evidence of a leak."""
    return (F.col("distance") == 0) & (F.col("end") - F.col("start") < LEAST_CHARACTERS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place of the copy."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
