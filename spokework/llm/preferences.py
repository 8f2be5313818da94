"""Pairs of a chosen and a rejected conversation as one prompt and two masked completions.

Everything is done with built-in functions, and the turns of an ordinary conversation are shuffled
once. Conversations meet only by id, however many begin alike.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.llm.scratch import stored
from spokework.operators.lookup import LookupTable
from spokework.operators.ranking import with_row_numbers

_SIDES = ("chosen", "rejected")
_EXAMPLE_KEY = ("conv_id", "segment")
_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, its role, a line feed, its text, ``closing`` and ``gap``.

    The defaults are ChatML. Only the text and the closing of ``trained_role`` carry loss.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def __post_init__(self) -> None:
        if min(len(self.opening), len(self.closing)) < 2:
            raise ValueError("opening and closing must have two characters or more")

    def defused(self, text: Column) -> Column:
        """``text`` with a space put into each opening or closing, so it cannot forge a turn."""
        marks = (self.opening, self.closing)
        starts = "|".join(
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in marks
        )
        return F.regexp_replace(text, starts, "$0 ")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 4096,
) -> DataFrame:
    """One training example for each ``conv_id`` in two tables of ``turn``, ``role`` and ``text``.

    - ``prompt`` renders the ``n_prompt_turns`` leading turns in which role and text agree.
    - ``chosen`` and ``rejected`` render the rest, so each conversation is the prompt plus one.
    - ``chosen_mask`` and ``rejected_mask`` list the spans of these that carry loss, in code points
      from 0 with the end excluded. The prompt carries none.
    - ``status`` is ``ok`` if both have such a span. Otherwise it is ``unpaired`` (one table lacks
      the conversation), ``identical`` or ``nothing_to_train``. No conversation is dropped.
    - ``segment`` is 0, unless a conversation has more than ``segment_turns`` turns. It then goes on
      in further rows, whose prompts and completions continue those before and whose masks and
      status speak of their own row. So no task holds all of it, and nothing is cut off.

    Turns go by ``turn``, nulls last, then by role and text. A null text is empty, a null role is
    ``unknown_role``, and a repeated row counts once. Rows with a null ``conv_id`` belong to no
    conversation and, like other columns, are ignored. Empty tables give no rows.
    """
    one, other = (
        rows.select("conv_id", "turn", "role", "text", F.lit(side).alias("side"))
        for rows, side in zip((chosen, rejected), _SIDES)
    )
    return format_combined_preferences(one.union(other), template, segment_turns)


def format_combined_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), segment_turns: int = 4096
) -> DataFrame:
    """``format_preferences`` for one table, whose ``side`` is ``chosen`` or ``rejected``.

    Prefer this where the two sides of a conversation are stored together. They then travel in the
    same compressed block of the shuffle, in which the turns that they share take room only once.
    Rows with a null or any other ``side`` belong to no conversation and are ignored.
    """
    pairs = _pair_sides(
        _segment_turns(_turns(turns, template), segment_turns), template
    )

    one, other = (F.col(f"{side}_turns.written") for side in _SIDES)
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    agreeing = (F.array_position(F.array_append(same, False), False) - 1).cast("int")
    status = (
        F.when(F.col("unpaired"), "unpaired")
        .when((F.col("chosen") == "") & (F.col("rejected") == ""), "identical")
        .when(
            F.least(F.size("chosen_mask"), F.size("rejected_mask")) == 0,
            "nothing_to_train",
        )
        .otherwise("ok")
    )
    return (
        pairs.withColumn(
            "n_prompt_turns", F.when(F.col("has_parted"), 0).otherwise(agreeing)
        )
        .select(
            *_EXAMPLE_KEY,
            "n_prompt_turns",
            F.array_join(F.slice(one, 1, F.col("n_prompt_turns")), "").alias("prompt"),
            *(
                column
                for side in _SIDES
                for column in _completion_columns(side, template)
            ),
            (F.least(F.size(one), F.size(other)) == 0).alias("unpaired"),
        )
        .withColumn("status", status)
        .drop("unpaired")
    )


def _turns(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    return conversations.where(
        F.col("conv_id").isNotNull() & F.col("side").isin(*_SIDES)
    ).select(
        "conv_id",
        "side",
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _segment_turns(turns: DataFrame, size: int) -> DataFrame:
    """The turns partitioned by example, with their ``segment`` and with ``has_parted``: whether the
    two sides differ in an earlier segment."""
    counts = turns.groupBy("conv_id", "side").count()
    crowded = LookupTable(
        counts.where(F.col("count") > size).select("conv_id"), ["conv_id"]
    )
    whole = turns.withColumns(
        {"segment": F.lit(0).cast("long"), "has_parted": F.lit(False)}
    )
    if not crowded.size.rows:
        # Catalyst drops a constant from later groupings, so it must not be a partitioning key.
        return whole.repartition("conv_id")

    thread = F.struct("conv_id", "side")
    long_ones = (
        crowded.attach(turns, "left_semi").distinct().withColumn("thread", thread)
    )
    numbered = with_row_numbers(
        long_ones, ["thread", *_TURN_SORT_COLUMNS], "overall", "place"
    ).drop("overall")
    placed = stored(numbered.withColumn("segment", F.expr(f"(place - 1) div {size}")))
    lone_turns = (
        placed.groupBy(*_EXAMPLE_KEY, "place", "role", "text")
        .count()
        .where("count = 1")
    )
    partings = lone_turns.groupBy("conv_id").agg(F.min("segment").alias("parting"))
    has_parted = F.coalesce(F.col("parting") < F.col("segment"), F.lit(False))
    marked = (
        LookupTable(partings, ["conv_id"])
        .attach(placed)
        .withColumn("has_parted", has_parted)
    )
    short_ones = crowded.attach(whole, "left_anti")
    return short_ones.unionByName(marked.select(*whole.columns)).repartition(
        *_EXAMPLE_KEY
    )


def _pair_sides(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Each example with both sides' turns in order, written out and with their offsets."""
    role = template.defused(F.col("role"))
    text = template.defused(F.col("text"))
    end = F.sum(F.length("written")).over(
        Window.partitionBy(*_EXAMPLE_KEY, "side").orderBy(*_TURN_SORT_COLUMNS)
    )
    turn = F.struct(
        end.alias("end"),
        (end - F.length("written") + F.length("header")).alias("text_start"),
        (F.col("role") == template.trained_role).alias("trained"),
        "written",
    )

    def in_order(side: str) -> Column:
        own = F.collect_list(F.when(F.col("side") == side, F.col("placed")))
        return F.sort_array(own).alias(f"{side}_turns")

    return (
        turns.distinct()
        .withColumn("header", F.concat(F.lit(template.opening), role, F.lit("\n")))
        .withColumn(
            "written", F.concat("header", text, F.lit(template.closing + template.gap))
        )
        .withColumn("placed", turn)
        .groupBy(*_EXAMPLE_KEY, "has_parted")
        .agg(*map(in_order, _SIDES))
    )


def _completion_columns(side: str, template: ChatTemplate) -> list[Column]:
    """What a side says after the prompt, and the spans of that which carry loss."""
    turns = F.col(f"{side}_turns")
    rest = F.slice(turns, F.col("n_prompt_turns") + 1, F.size(turns))
    before = F.coalesce(F.get(turns, F.col("n_prompt_turns") - 1)["end"], F.lit(0))

    def span(turn: Column) -> Column:
        end = turn["end"] - len(template.gap) - before
        return F.struct((turn["text_start"] - before).alias("start"), end.alias("end"))

    mask = F.transform(F.filter(rest, lambda turn: turn["trained"]), span)
    return [F.array_join(rest["written"], "").alias(side), mask.alias(f"{side}_mask")]
