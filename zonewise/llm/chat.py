"""Chat dialogues rendered from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.llm.columns import let
from zonewise.session import ensure_checkpoint_dir

TURN = "<|{role}|>\n"
END = "<|end|>\n"


def rotate_perspectives(
    turns: DataFrame, speaker: str = "role", narrators: tuple[str, ...] = ("system",), part_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, that one as the assistant.

    ``turns`` holds ``conv_id``, ``turn``, ``text`` and the column ``speaker``.
    In the rendering for a participant, their turns carry the role
    ``assistant``, those of all others ``user`` with the speaker's name, and
    those of ``narrators`` stay ``system`` and get no perspective of their own.
    Returns ``conv_id``, ``participant``, ``part``, ``n_turns``, ``text`` and
    ``mask``: (start, length) character spans to train on, which are the
    participant's own words with the end mark after them, so that the model
    learns to stop.

    Turns are ordered by ``turn``, then speaker and text; NULL turns come first
    and identical rows count as often as they stand. A conversation is rendered
    in parts of ``part_turns`` turns in this order, whatever their numbers, so
    that no endless dialogue lands in one row. Rows without a ``conv_id`` form
    one conversation. A NULL speaker is called "unknown", a
    NULL text is empty. Other columns are ignored. Marks of the template that
    stand in a text or name get a blank inside, so that they end no turn.
    """
    said = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col(speaker), F.lit("unknown")).alias("who"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    sizes = said.groupBy("conv_id").agg(F.count("*").alias("size")).where(F.col("size") > part_turns)
    # The hash deals all rows anew for the join, where Spark can split a long conversation.
    ids = sizes.select(F.col("conv_id").alias("long_id"), F.xxhash64("conv_id").alias("long_hash"))
    long = ids, F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.xxhash64("conv_id") == F.col("long_hash"))
    short = said.join(*long, "left_anti").select("conv_id", F.lit(0).cast("long").alias("part"), "said")
    dealt = short.unionAll(_in_parts(said.join(*long, "left_semi"), part_turns))
    parts = dealt.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    people = said.where(~F.col("said.who").isin(*narrators)).select("conv_id", F.col("said.who").alias("participant")).distinct()
    mine = parts.withColumnRenamed("conv_id", "conv").join(people, F.col("conv").eqNullSafe(F.col("conv_id")))
    return mine.select(
        "conv_id", "participant", "part", F.size("turns").cast("long").alias("n_turns"), F.inline(F.array(_render(F.col("turns"), F.col("participant"), narrators)))
    )


def _in_parts(said: DataFrame, part_turns: int) -> DataFrame:
    """``said`` with the ``part`` of each turn, by its rank in the conversation.

    Equal turns are counted first, then all are dealt out in order, so that a
    conversation of any size spreads over many tasks. Each task ranks its own
    slice, and the sizes of the slices before are added.
    """
    ensure_checkpoint_dir(said.sparkSession)
    counted = said.groupBy("conv_id", "said").agg(F.count("*").alias("n"))
    # Kept, as the limits of the slices may differ when they are drawn again.
    slices = counted.repartitionByRange("conv_id", "said").withColumn("slice", F.spark_partition_id()).checkpoint()

    def before(window: Window) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sizes = slices.groupBy("conv_id", "slice").agg(F.sum("n").alias("n"))
    offsets = sizes.select(
        F.col("conv_id").alias("conv"), F.col("slice").alias("at"), before(Window.partitionBy("conv_id").orderBy("slice")).alias("offset")
    ).where("offset > 0")  # at most one conversation a slice began in an earlier one
    ranked = slices.withColumn("rank", before(Window.partitionBy("conv_id", "slice").orderBy("said"))).join(
        F.broadcast(offsets), F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("slice") == F.col("at")), "left"
    )
    first = F.col("rank") + F.coalesce("offset", F.lit(0))
    placed = ranked.select("conv_id", "said", first.alias("first"), (first + F.col("n")).alias("end"))
    part = F.explode(F.sequence(F.floor(F.col("first") / part_turns), F.floor((F.col("end") - 1) / part_turns))).alias("part")
    copies = F.least("end", (F.col("part") + 1) * part_turns) - F.greatest("first", F.col("part") * part_turns)
    return placed.select("*", part).select("conv_id", "part", F.explode(F.array_repeat("said", copies.cast("int"))).alias("said"))


def _unmarked(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def _render(turns: Column, participant: Column, narrators: tuple[str, ...]) -> Column:
    """Struct of the rendered ``text`` and its ``mask``."""
    def piece(turn: Column) -> Column:
        own = turn["who"] == participant
        head = (
            F.when(own, F.lit(TURN.format(role="assistant")))
            .when(turn["who"].isin(*narrators), F.lit(TURN.format(role="system")))
            .otherwise(F.concat(F.lit("<|user name="), _unmarked(turn["who"]), F.lit("|>\n")))
        )
        body = F.concat(_unmarked(turn["text"]), F.lit(END))
        return F.struct(head.alias("head"), body.alias("body"), own.alias("own"))

    def masked(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

        def add(state: Column, p: Column) -> Column:
            begin, length = state["at"] + F.length(p["head"]), F.length(p["body"])
            span = F.array(F.struct(begin.alias("start"), length.alias("length")))
            return F.struct(
                (begin + length).alias("at"),
                F.when(p["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"),
            )

        return F.struct(
            F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
            F.aggregate(pieces, start, add, lambda state: state["mask"]).alias("mask"),
        )

    return let(F.transform(turns, piece), masked)
