"""Format preference pairs as a prompt and two masked completions, in native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.columns import column

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `before_role + role + after_role + text + end + gap`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def render(self, turn: Column) -> Column:
        return F.concat(self.header(turn), turn["text"], F.lit(self.end + self.gap))

    def defuse(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so that `text` cannot inject a turn."""
        for marker in (self.before_role, self.end):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into one `turns` array per conversation.

    Rows are deduplicated and sorted by turn number, nulls first, with ties broken by role and text.
    Rows with a null `conv_id` are dropped. Each conversation must fit in a single row, as must the
    training example built from it.
    """
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    messages = F.transform(sorted_turns, lambda turn: turn.dropFields("turn"))
    return (
        turns.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(messages.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trainable_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Split each conversation pair where it diverges, and render the prompt and both completions.

    `chosen` and `rejected` are arrays of turns with `role` and `text` fields. Each is replaced by
    its rendered turns after the common prefix, so prompt plus completion always equals the full
    conversation. The following columns are added or replaced; others pass through:

    - `n_shared_turns` and `prompt`: the longest common prefix of whole turns.
    - `chosen_loss_spans`, `rejected_loss_spans`: the character ranges of each completion to train
      on, as zero-based `start` and exclusive `end`. They cover the text and end marker of each turn
      whose role is in `trainable_roles`. Everything else is masked, including the entire prompt.
    - `usable`: whether both completions have at least one loss span.

    Null conversations, turns, roles and texts are treated as empty. Identical conversations go
    entirely into the prompt and are not usable. All rows are returned, including duplicates.
    """
    cleaned = F.array(*(_clean_turns(F.col(side), template) for side in SIDES))
    # Bind values through `transform` so they are evaluated once, however often they are referenced.
    with_prefix_length = F.transform(F.array(cleaned), _with_common_prefix_length)
    example = F.transform(
        with_prefix_length, lambda pair: _render_pair(pair, template, trainable_roles)
    )
    added_cols = pairs.select(F.inline(example)).columns
    passthrough_cols = [
        column(name) for name in pairs.columns if name.lower() not in added_cols
    ]
    is_usable = (F.size("chosen_loss_spans") > 0) & (F.size("rejected_loss_spans") > 0)
    return pairs.select(*passthrough_cols, F.inline(example)).withColumn(
        "usable", is_usable
    )


def _clean_turns(turns: Column, template: ChatTemplate) -> Column:
    def clean_turn(turn: Column) -> Column:
        fields = {name: F.coalesce(turn[name], F.lit("")) for name in ("role", "text")}
        return F.struct(
            *(template.defuse(value).alias(name) for name, value in fields.items())
        )

    return F.coalesce(F.transform(turns, clean_turn), F.array())


def _with_common_prefix_length(sides: Column) -> Column:
    turns_match = F.zip_with(
        sides[0], sides[1], lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = (
        F.array_position(F.array_append(turns_match, False), False).cast("int") - 1
    )
    return F.struct(sides.alias("sides"), prefix_length.alias("shared"))


def _render_pair(
    pair: Column, template: ChatTemplate, trainable_roles: Sequence[str]
) -> Column:
    def render_turns(turns: Column) -> Column:
        return F.array_join(F.transform(turns, template.render), "")

    prefix_length = pair["shared"]
    fields = [
        prefix_length.alias("n_shared_turns"),
        render_turns(F.slice(pair["sides"][0], 1, prefix_length)).alias("prompt"),
    ]
    for i, side in enumerate(SIDES):
        turns = pair["sides"][i]
        completion = F.slice(turns, prefix_length + 1, F.size(turns) - prefix_length)
        spans = _loss_spans(completion, template, trainable_roles)
        fields += [
            render_turns(completion).alias(side),
            spans.alias(f"{side}_loss_spans"),
        ]
    return F.struct(*fields)


def _loss_spans(
    turns: Column, template: ChatTemplate, trainable_roles: Sequence[str]
) -> Column:
    def build_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("written"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["written"] + F.length(template.header(turn))
        end = start + F.length(turn["text"]) + len(template.end)
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_trainable = turn["role"].isin(list(trainable_roles))
        return build_state(
            end + len(template.gap),
            F.when(is_trainable, updated_spans).otherwise(acc["spans"]),
        )

    initial_state = build_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    return F.aggregate(turns, initial_state, add_turn, lambda acc: acc["spans"])
