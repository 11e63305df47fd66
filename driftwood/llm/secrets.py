"""Incremental secret scans over every version of every text.

Each text is a *blob*, addressed by its SHA-256. A ledger on shared storage
records which blobs were scanned under which version of which rule, with what
was found. A scan reads only the pairs that the ledger lacks, each blob once
however many paths hold it, and findings are joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.work_tables import written
from driftwood.session import new_work_dir
from driftwood.sources.tables import read_table

SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob binary, rule string, spans {SPANS}"
# So many digests of new blobs, a few MB, are sent to every task that reads texts.
FEW_BLOBS = 50_000


@dataclass(frozen=True)
class Rule:
    """A regular expression; a match counts if ``group`` of it has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    # A password, secret, token or key that is assigned a value.
    Rule("assign", 1, r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    # A cloud access key.
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    # A long hexadecimal number. Runs are maximal, so the length can stand in the pattern.
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)


def found_spans(text: Column, rule: Rule) -> Column:
    """The rule's leftmost non-overlapping matches as spans of code points.

    Spark's functions return matched strings, not places. What ``split`` leaves
    between the matches and the matches themselves alternate, so their lengths
    add up to each match's start.
    """
    def lengths(strings: Column) -> Column:
        return F.transform(strings, F.char_length)

    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"),
                          lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
                          lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"))
    none = F.array().cast(SPANS)

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["value"] >= rule.least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), placed).otherwise(none)


def create_ledger(spark: SparkSession, ledger: str) -> None:
    """An empty ledger in the folder ``ledger``: the spans found in each blob under each rule version."""
    spark.range(0).select(F.lit(b"").alias("blob"), F.lit("").alias("rule"),
                          F.array().cast(SPANS).alias("spans")).write.parquet(ledger)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``versions`` (``path``, ``text``) and return ``path, blob, findings`` for each row.

    What the ledger lacks is scanned and appended in one write, so a stopped run
    leaves either all of its findings or none. ``findings`` is an array of
    ``start, rule_order, kind, end`` under the given rules, by start, then in
    the order of ``rules``; it is empty for most texts. Null texts count as
    empty. Repeated rows and null paths are kept as they are.

    The ledger is asked for digests alone. If few blobs are new, only their
    texts leave the tasks that read them.
    """
    spark = versions.sparkSession
    keys = [rule.key for rule in rules]
    text = F.coalesce(F.col("text"), F.lit(""))
    versions = versions.select("path", text.alias("text"), F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("blob"))
    paths = written(versions.select("path", "blob"), "secret-paths")

    known = (spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule").isin(keys))
             .groupBy("blob").agg(F.collect_set("rule").alias("known")))
    new = written(paths.select("blob").distinct().join(known, "blob", "left")
                  .withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
                  .where(F.size("known") < len(keys)), "new-blobs")
    if new.count() <= FEW_BLOBS:
        versions = versions.join(F.broadcast(new.select("blob")), "blob", "left_semi")
    unseen = versions.groupBy("blob").agg(F.first("text").alias("text")).join(new, "blob")
    scanned = F.array(*[F.when(~F.array_contains("known", rule.key), F.struct(
        F.lit(rule.key).alias("rule"), found_spans(F.col("text"), rule).alias("spans"))) for rule in rules])
    (unseen.select("blob", F.inline(F.filter(scanned, lambda pair: pair.isNotNull())))
     .write.mode("append").parquet(ledger))

    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)])
    findings = (spark.read.schema(LEDGER).parquet(ledger)
                .where(F.col("rule").isin(keys) & (F.size("spans") > 0))
                .select("blob", F.transform("spans", lambda span: F.struct(
                    span["start"].alias("start"), order[F.col("rule")].alias("rule_order"),
                    F.substring_index("rule", "@", 1).alias("kind"), span["end"].alias("end"))).alias("found"))
                .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set("found"))).alias("findings")))
    findings = written(findings, "secret-findings")
    return (paths.join(findings, "blob", "left")
            .withColumn("findings", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)))
            .select("path", "blob", "findings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where, scanned with a new ledger."""
    ledger = new_work_dir(spark, "secret-ledger")
    create_ledger(spark, ledger)
    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda finding: finding["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(documents, ledger).select(
        F.col("path").alias("doc_id"), *[count(rule.kind) for rule in RULES],
        F.sha2(F.encode(spans, "UTF-8"), 256).alias("base_sha256"), spans.alias("spans"))
