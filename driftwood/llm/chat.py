"""Chat formatting that shows each dialogue from every participant's side.

For each participant the dialogue is rendered once with that speaker as the
assistant and all others as named users. The spans that the assistant speaks
are what a model is trained on; everything else is context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Speakers that set the scene and take no part; they are never the assistant.
NARRATORS = ("system",)
# Turn numbers per row of the result: a longer dialogue is continued in further parts.
TURNS_PER_PART = 256


def _header(role: Column, speaker: Column, narrators: tuple[str, ...]) -> Column:
    name = (F.when(role.isin(*narrators), role).when(role == speaker, F.lit("assistant"))
            .otherwise(F.concat(F.lit("user name="), F.coalesce(role, F.lit("unknown")))))
    return F.concat(F.lit(TURN_START), name, F.lit("\n"))


def perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS,
                 turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render ``turns`` (``conv_id, turn, role, text``) once per conversation and participant.

    Returns ``conv_id, speaker, part, text, mask``: the parts of a dialogue in
    order make up its text, and ``mask`` has the spans (``start, end`` in
    characters of the part) that the speaker says, the end mark included.

    Rows that repeat a turn exactly count once; different texts under one turn
    number all stay, ordered by role and text. A null text is an empty turn. A
    null role is an unnamed user and no participant, and a conversation with
    no participant gives no row. A row without a conversation or a turn number
    has no place in a dialogue, so it makes a part of its own, numbered by a
    hash below 0; without a conversation, only its own speaker sees it.

    Chat marks in a text or a role lose their first bar (``<im_start|>``), so that no one
    can speak for another.
    """
    def harmless(text: str) -> Column:
        return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1|>")

    turns = turns.select("conv_id", "turn", harmless("role").alias("role"), F.coalesce(harmless("text"), F.lit("")).alias("text"))
    alone = F.col("conv_id").isNull() | F.col("turn").isNull()
    part = F.when(alone, F.xxhash64("turn", "role", "text").bitwiseOR(F.lit(-1 << 63))).otherwise(
        F.floor(F.col("turn") / turns_per_part))
    speakers = (turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*narrators))
                .where("conv_id IS NOT NULL").select(F.col("conv_id").alias("of_conv"), F.col("role").alias("speaker")).distinct())
    parts = (turns.withColumn("part", part.cast("long")).groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("said")))

    speaker = F.col("speaker")
    pieces = F.transform("said", lambda t: F.struct(
        t["role"].eqNullSafe(speaker).alias("own"), _header(t["role"], speaker, narrators).alias("header"),
        F.concat(t["text"], F.lit(TURN_END)).alias("body")))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["header"])
        end = start + F.char_length(piece["body"])
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(done["mask"], F.array(F.struct(
            start.alias("start"), end.alias("end"))))).otherwise(done["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    # A row without a conversation is seen by its own speaker only.
    strays = (parts.where("conv_id IS NULL").withColumn("speaker", F.get("said", F.lit(0))["role"])
              .where(speaker.isNotNull() & ~speaker.isin(*narrators)))
    seen = parts.join(speakers, F.col("conv_id") == F.col("of_conv")).drop("of_conv").unionByName(strays)
    return (seen.withColumn("pieces", pieces)
            .select("conv_id", "speaker", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "").alias("text"),
                    F.aggregate("pieces", nothing, add, lambda done: done["mask"]).alias("mask")))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered from each participant's side."""
    return perspectives(read_table(spark, tables_dir, "conversations"))
