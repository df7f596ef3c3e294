"""Format chosen and rejected conversations as preference examples using Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    floor,
    length,
    lit,
    md5,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from payatlas.operators.joins import join_evenly


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns are trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """Return a turn's text followed by its closing delimiter."""
        return concat(turn.text, lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered_turns = transform(
            turns, lambda turn: concat(self.header(turn), self.body(turn))
        )
        return array_join(rendered_turns, "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the half-open character spans of ``trained_role`` bodies in ``render(turns)``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self.header(turn))
            end = start + length(self.body(turn))
            extended_spans = concat(
                acc.spans, array(struct(start.alias("start"), end.alias("end")))
            )
            spans = when(turn.role == self.trained_role, extended_spans).otherwise(
                acc.spans
            )
            return struct(end.alias("length"), spans.alias("spans"))

        initial_acc = struct(lit(0), array()).cast(
            "struct<length:long, spans:array<struct<start:long, end:long>>>"
        )
        return aggregate(turns, initial_acc, accumulate_spans).spans


def format_preferences(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each pair's common prefix as ``prompt`` and the remaining turns as completions.

    ``turns_df`` has the columns ``pair_id``, ``chosen`` (false for the rejected conversation),
    ``turn``, ``role`` and ``text``; others are ignored. The prompt is the longest prefix of turns
    that match on number, role and text. The result has ``pair_id``, ``part``, ``prompt_turns``,
    ``prompt``, the completions ``chosen`` and ``rejected``, and their loss masks ``chosen_mask``
    and ``rejected_mask``. Concatenating prompt and completion gives the full conversation.

    Each pair produces one row per ``turns_per_part`` turn numbers, usually a single row with
    ``part`` 0. Very long conversations are split across tasks; concatenate their parts in order.

    Null text defaults to an empty string, a null role to the template's ``missing_role`` and a null
    turn number to 0. Rows are deduplicated, and turns with the same number are ordered by role and
    text. Rows with a null ``chosen`` belong to both sides; rows with a null ``pair_id`` are dropped.
    A side that is missing, or has no turns after the prompt, gets an empty completion and mask.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(0))
    turn_struct = struct(
        turn_number.alias("turn"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    flagged_turns_df = turns_df.where("pair_id IS NOT NULL").select(
        "pair_id",
        floor(turn_number / turns_per_part).alias("part"),
        expr("chosen IS NOT FALSE AS in_chosen"),
        expr("chosen IS NOT TRUE AS in_rejected"),
        turn_struct.alias("entry"),
    )
    parts_df = flagged_turns_df.groupBy("pair_id", "part").agg(
        expr("sort_array(collect_set(entry) FILTER (WHERE in_chosen)) AS chosen"),
        expr("sort_array(collect_set(entry) FILTER (WHERE in_rejected)) AS rejected"),
    )
    turn_matches = array_append(
        zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False
    )
    prefix_length = when(expr("part > fork"), 0).otherwise(
        array_position(turn_matches, False) - 1
    )
    split_df = join_evenly(
        parts_df, _find_early_divergences(flagged_turns_df), ["pair_id"], "left"
    ).withColumn("prompt_turns", prefix_length.cast("int"))
    completions = {
        side: expr(f"slice({side}, prompt_turns + 1, size({side}))")
        for side in ("chosen", "rejected")
    }
    return split_df.select(
        "pair_id",
        "part",
        "prompt_turns",
        template.render(expr("slice(chosen, 1, prompt_turns)")).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _find_early_divergences(flagged_turns_df: DataFrame) -> DataFrame:
    """Return the first differing part (``fork``) of the few pairs that diverge before their last."""
    return (
        flagged_turns_df.groupBy("pair_id", "part", unhex(md5(to_json("entry"))))
        .agg(expr("bool_or(in_chosen) AND bool_or(in_rejected) AS shared"))
        .groupBy("pair_id")
        .agg(
            expr("min(part) FILTER (WHERE NOT shared) AS fork"),
            F.max("part").alias("last"),
        )
        .where("fork < last")
        .drop("last")
    )
