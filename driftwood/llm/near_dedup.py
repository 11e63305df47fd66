"""Near-duplicate detection with HyperMinHash sketches.

A document is the set of its word shingles. Its sketch keeps, for each of some
equal ranges of hash values, the smallest value in a compressed form: the number
of leading zeros and the bits that follow. Documents whose sketches agree in a
band of registers are compared: first by sketch, then on their full sets.

Documents are wanted in groups, not in pairs, so only links that can still join
two groups are looked for. Each bucket of a band first compares its members with
a few of them. What is then left are members outside the bucket's main group,
and these are compared with every member of another group, many of them in tiles
that each hold a bounded number of sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from driftwood.llm.components import components
from driftwood.sources.work_tables import written
from driftwood.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 80  # in hundredths
# At a similarity of 0.85, a link is missed by all bands once in four million times.
BANDS, BAND_REGISTERS = 26, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# A pair is compared in full unless its sketches put it so many standard deviations too low.
MARGIN = 4.5
# Rounds in which each bucket's members are compared with one of them.
CENTRE_ROUNDS = 2
# Comparisons in full for each member in such a round.
LIKELIEST = 3
# Up to so many sets around one main group are compared as pairs of rows; more
# are dealt into tiles of about so many by so many.
PAIRED_SETS, TILE_SETS = 16, 512
BYTES_AT_ONCE = 1 << 22
TEXTS_AT_ONCE = 512

_STARTS = np.array([(i << 64) // REGISTERS for i in range(REGISTERS)], dtype=np.uint64)
_random = np.random.default_rng(20)
_FIRST, _STEP = _random.integers(0, REGISTERS, REGISTERS), _random.choice(
    [s for s in range(1, REGISTERS) if np.gcd(s, REGISTERS) == 1], REGISTERS)


def _word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the whole text, with A-Z in lower case."""
    from xxhash import xxh3_64_intdigest

    data, found, start = (text or "").encode("utf-8", "replace").lower(), [], 0
    while start < len(data):
        end = start + BYTES_AT_ONCE
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = data[start:end].split()
        found.append(np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)))
        start = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of the text's shingles of ``width`` words.

    A text with fewer words is one shingle, and one without words has none.
    """
    words = _word_hashes(text)
    if not len(words):
        return words
    number = max(1, len(words) - width + 1)
    mixed = np.full(number, min(len(words), width), dtype=np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed ^ words[i:i + number]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set, none of them empty.

    A register whose range has no value takes over that of another, found in an
    order that depends on the register only, so that registers of two sets agree
    as often as the sets overlap however small they are.
    """
    filled = np.zeros((len(sets), REGISTERS), dtype=bool)
    registers = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
    for row, values in enumerate(sets):
        at = np.searchsorted(values, _STARTS)
        ends = np.append(at[1:], len(values))
        own = np.flatnonzero(at < ends)
        least = (values[at[own]] - _STARTS[own]) * np.uint64(REGISTERS)
        fraction, exponent = np.frexp(np.maximum(least, 1).astype(np.float64))
        mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
        registers[row, own] = (64 - exponent).clip(0).astype(np.uint16) << np.uint16(MANTISSA_BITS) | mantissa
        filled[row, own] = True
    source, given = registers.copy(), filled.copy()
    open_rows = filled.any(axis=1)
    for attempt in range(REGISTERS):
        if given[open_rows].all():
            break
        other = (_FIRST + attempt * _STEP) % REGISTERS
        take = ~given & filled[:, other]
        registers[take] = source[:, other][take]
        given |= take
    return registers


def estimated_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two arrays of sketches, corrected for registers that agree by chance.

    Two different minima share leading zeros and mantissa with a chance of about
    0.72 * ab / (a + b)^2 / 2^bits for sets of a and b values.
    """
    agree = (left == right).mean(axis=1)
    total = (left_size + right_size).astype(np.float64)
    chance = 0.7213 * (left_size / total) * (right_size / total) / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance)


# Sets that no document stands for have numbers from here on, above any usual id.
OWN_NUMBERS = 1 << 62


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at:at + TEXTS_AT_ONCE]
                sets = [shingles(text, width) for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets],
                                    "content": [xxh3_128_digest(s.tobytes()) for s in sets],
                                    "sketch": [s.tobytes() for s in sketches(sets)]})

    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(sketch, "doc_id string, n_shingles long, content binary, sketch binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def _buckets(sets: DataFrame) -> DataFrame:
    """``bucket, id`` for each band of each set that shares its registers with another set."""
    def band(i: Column) -> Column:
        return F.xxhash64(i, F.substring("sketch", i * (2 * BAND_REGISTERS) + 1, F.lit(2 * BAND_REGISTERS)))

    rows = sets.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("bucket")
    return rows.join(written(shared, "shared-buckets"), "bucket")


def _may_link(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray,
              least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs sizes and sketches leave open, and the estimated similarity of all."""
    found = estimated_similarity(left, right, left_size, right_size)
    # Small sets fill few registers of their own, so their estimates vary more.
    larger = np.maximum(left_size, right_size)
    spread = np.sqrt(least / 100 * (1 - least / 100) / np.minimum(REGISTERS, larger))
    return (found >= least / 100 - MARGIN * spread) & (np.minimum(left_size, right_size) * 100 >= larger * least), found


def _linked(left: np.ndarray, right: np.ndarray, least: int) -> bool:
    """Whether two full sets are similar enough."""
    small, large = sorted((left, right), key=len)
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= least * (len(small) + len(large) - common)


def _promising(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The distinct ``pairs`` (``a, b``) that may be links, with their estimated ``similarity``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                keep, found = _may_link(left, right, batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), least)
                yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": found})[keep]

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .mapInPandas(compare, "a long, b long, similarity double"))


def _links(pairs: DataFrame, full: DataFrame, least: int) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_linked(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64), least)
                    for left, right in zip(batch["set_a"], batch["set_b"], strict=True)]
            yield batch.loc[keep, ["a", "b"]]

    sides = [full.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in ("a", "b")]
    return pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").mapInPandas(verify, "a long, b long")


def _tile_links(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Links between the sets ``outside`` and the others of a tile, as many as join its groups."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    registers, sizes = sketches(sets), np.array([len(s) for s in sets])
    outside = rows["outside"].to_numpy()
    members, ids, groups = np.flatnonzero(~outside), rows["id"].to_numpy(), rows["group"].to_numpy().copy()
    found = []
    for one in np.flatnonzero(outside):
        open_, similarity = _may_link(registers[members], registers[one], sizes[members], sizes[one], least)
        for other in members[open_][np.argsort(-similarity[open_], kind="stable")]:
            if groups[one] != groups[other] and _linked(sets[one], sets[other], least):
                found.append((ids[one], ids[other]))
                groups[groups == groups[one]] = groups[other]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``bucket, id, group, main``: each member's group and the largest group of its bucket, where there are several."""
    if groups is None:
        grouped = members.withColumn("group", F.col("id"))
        main = grouped.groupBy("bucket").agg(F.min_by("id", F.xxhash64("id")).alias("main"))
    else:
        grouped = written(members.join(groups, "id", "left").select(
            "bucket", "id", F.coalesce("component", "id").alias("group")), "grouped-buckets")
        main = (grouped.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
                .where("groups > 1").select("bucket", "main"))
    return grouped.join(written(main, "main-groups"), "bucket")


def _central_links(grouped: DataFrame, sets: DataFrame, full: DataFrame, least: int, turn: int) -> DataFrame:
    """Links of those outside their bucket's main group with one of its members, a different one each turn."""
    centres = grouped.where("group = main").groupBy("bucket").agg(F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("b"))
    pairs = grouped.where("group != main").join(written(centres, "centres"), "bucket").select(F.col("id").alias("a"), "b")
    likeliest = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    pairs = _promising(pairs, sets, least).withColumn("nth", F.row_number().over(likeliest))
    return _links(pairs.where(F.col("nth") <= LIKELIEST), full, least)


def _remaining_links(grouped: DataFrame, sets: DataFrame, full: DataFrame, least: int) -> DataFrame:
    """Links that join any two groups which share a bucket.

    At least one of two groups is not the bucket's main group. So all sets that
    share buckets with one main group are taken together, once for all bands, and
    those outside it are compared with all.
    """
    around = written(grouped.select("main", "id", "group").distinct(), "around-main-groups")
    sizes = around.groupBy("main").agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("group") != F.col("main")).alias("out"))
    around = around.join(written(sizes, "main-group-sizes"), "main")

    few = around.where(F.col("all") <= PAIRED_SETS)
    pairs = (few.select("main", F.col("id").alias("a"), "group")
             .join(few.select("main", F.col("id").alias("b"), F.col("group").alias("group_b")), "main")
             .where("a < b and group != group_b").select("a", "b"))

    def tiles(n: str) -> Column:
        return F.ceil(F.col(n) / TILE_SETS)

    def own_tile(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), tiles(n))

    def every_tile(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), tiles(n) - 1))

    many = around.where(F.col("all") > PAIRED_SETS)
    dealt = (many.where("group != main").select("main", "id", "group", F.lit(True).alias("outside"), own_tile("out").alias("i"), every_tile("all").alias("j"))
             .unionByName(many.select("main", "id", "group", F.lit(False).alias("outside"), every_tile("out").alias("i"), own_tile("all").alias("j"))))
    in_tiles = dealt.join(full, "id").groupBy("main", "i", "j").applyInPandas(lambda rows: _tile_links(rows, least), "a long, b long")
    return _links(_promising(pairs, sets, least), full, least).unionByName(in_tiles)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, least: int = LEAST_SIMILARITY) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) that are linked by near copies.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``least`` hundredths or more. Returns ``doc_id,
    n_shingles, component_id, kept``: the smallest id that can be reached over
    links, and whether it is the document's own.

    Words are separated by ASCII white space, and A-Z count as lower case. A
    document without words (a null or empty text) is linked with nothing and
    stays. Rows that repeat an id share its group. A null id is never a group's
    smallest and stays only where its text has no copy with an id.
    """
    documents = written(_sketched(docs, width), "sketches")
    filled = documents.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    several = written(filled.groupBy("doc_id").agg(F.min("content").alias("a"), F.max("content").alias("b"))
                      .where("a < b").select("doc_id"), "ids-of-several-texts")
    # Equal sets are one from here on: a text with very many copies costs no more than one. A set
    # goes by its first document, or by a number of its own if that document has other texts too.
    own_number = F.shiftrightunsigned(F.xxhash64("content"), 2) + F.lit(OWN_NUMBERS)
    sets = filled.groupBy("content").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"),
                                         F.first("sketch").alias("sketch"))
    sets = written(sets.join(several, F.col("first") == F.col("doc_id"), "left").withColumn(
        "id", F.when(F.col("doc_id").isNull(), F.col("first")).otherwise(own_number)).drop("doc_id"), "shingle-sets")
    members = written(_buckets(sets), "buckets")

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at:at + TEXTS_AT_ONCE]
                found = [shingles(t, width).tobytes() for t in rows["text"]]
                yield pd.DataFrame({"id": rows["doc_id"], "content": [xxh3_128_digest(s) for s in found], "shingles": found})

    def computed(texts: DataFrame) -> DataFrame:
        return texts.mapInPandas(compute, "id long, content binary, shingles binary")

    texts = docs.select("doc_id", "text")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    numbered = sets.where(F.col("id") >= OWN_NUMBERS).select("content", F.col("id").alias("number"))
    full = written(computed(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"])).select("id", "shingles").unionByName(
        computed(texts.join(several, "doc_id")).join(numbered, "content").select(F.col("number").alias("id"), "shingles")
        .dropDuplicates(["id"])), "full-sets")

    # Texts with the same id belong together.
    shared = written(filled.join(several, "doc_id").join(sets.select("content", "id"), "content").select("doc_id", "id").distinct(), "shared-ids")
    same = shared.join(shared.groupBy("doc_id").agg(F.min("id").alias("b")), "doc_id").select(F.col("id").alias("a"), "b")

    groups = None
    for turn in range(CENTRE_ROUNDS + 1):
        grouped = _grouped(members, groups)
        links = written(_central_links(grouped, sets, full, least, turn) if turn < CENTRE_ROUNDS else
                        _remaining_links(grouped, sets, full, least), "near-links")
        links = links.unionByName(same if groups is None else groups.select(F.col("id").alias("a"), F.col("component").alias("b")))
        groups = components(links)

    owners = sets.join(groups, "id", "left").select("content", "id", "first", F.coalesce("component", "id").alias("component"))
    # A set with a number of its own may belong to the smallest document of its group.
    # There are few of them, which Spark knows once they are written, so the groups need not be shuffled.
    named = written(owners.where(F.col("id") >= OWN_NUMBERS).groupBy("component").agg(F.min("first").alias("least")), "group-names")
    owners = owners.drop("first").join(named, "component", "left").select("content", F.least("component", "least").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (documents.select("doc_id", "n_shingles", "content").join(written(owners, "set-groups"), "content", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, least=85)
