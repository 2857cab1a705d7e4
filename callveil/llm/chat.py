"""Render each conversation once per participant, so that every speaker's turns become training targets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import evaluate_once, running_totals
from callveil.scale.joins import salted_lookup_join
from callveil.scale.running import Ordering
from callveil.session import materialize_as_table

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
# Speakers identified only by role get a neutral name, because roles are reassigned for each perspective.
NEUTRAL_NAMES = {"user": "speaker-1", "assistant": "speaker-2"}

# Per-turn overhead added to the text length, which also bounds the number of empty turns in a part.
_MARKUP_CHARS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant: str = "assistant"
    user: str = "user name={name}"

    def __post_init__(self):
        if min(len(self.opening), len(self.closing)) < 2:
            raise ValueError(
                "a marker needs at least two characters, so that it can be broken up inside a text"
            )

    def defuse(self, text: Column) -> Column:
        """Escape markers with a zero-width space, so that text and speaker names cannot open or close a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(
                text,
                F.lit(marker),
                F.lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}"),
            )
        return text

    def render(self, turn: Column, perspective: Column) -> Column:
        """Render a turn's `text` for `perspective`. `trained` is the target length, or null for other speakers."""
        speaker = turn["speaker"]
        neutral_names = (
            F.when(speaker == role, name) for role, name in NEUTRAL_NAMES.items()
        )
        sanitized_name = self.defuse(F.trim(F.regexp_replace(speaker, r"(?U)\s+", " ")))
        name = F.coalesce(
            *neutral_names,
            F.when(sanitized_name != "", sanitized_name),
            F.lit(UNKNOWN_SPEAKER),
        )
        user_role = F.replace(F.lit(self.user), F.lit("{name}"), name)
        role = (
            F.when(speaker == SYSTEM, SYSTEM)
            .when(speaker == perspective, self.assistant)
            .otherwise(user_role)
        )
        body = F.concat(self.defuse(turn["text"]), F.lit(self.closing))
        text = F.concat(F.lit(self.opening), role, F.lit("\n"), body, F.lit("\n"))
        return F.struct(
            text.alias("text"),
            F.when(speaker == perspective, F.length(body)).alias("trained"),
        )


def rotate_perspectives(
    conversations: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
) -> DataFrame:
    """Render each conversation per participant, returning `(conv_id, perspective, part, n_turns, text, mask)`.

    `conversations` must contain `conv_id`, `turn`, `text` and the column named by `speaker`. The participant in
    `perspective` is rendered as the assistant and the others as named users. `mask` is the loss mask: the
    `(start, end)` spans of `text` to train on, in code points.

    By default a conversation produces one row per participant with `part` 0, so it must fit in a single task. Set
    `part_chars` to split conversations into parts of roughly that length. Each part produces one row per participant
    who speaks in it, and the first system turn is prepended to later parts. Turns are never split or truncated.

    The `system` speaker keeps its role, and a null speaker is rendered as the user `unknown`. Neither gets a
    perspective, so a conversation with only such turns produces no rows. Null text is treated as empty, and rows with a
    null `conv_id` form one conversation. Rows are deduplicated. Turn numbers sort nulls last, with ties broken by
    speaker and then by the MD5 of the text. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if part_chars is not None and part_chars < 1:
        raise ValueError("part_chars must be positive")
    message = F.struct(
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = conversations.select(
        F.struct("conv_id").alias("dialogue"), message.alias("said")
    )
    parts = (
        _collect_turns_in_parts(turns, part_chars)
        if part_chars
        else _collect_turns(turns.withColumn("part", F.lit(0).cast("bigint")))
    )
    exploded = parts.withColumn(
        "perspective", F.explode(F.array_distinct("turns.speaker"))
    )
    perspective = F.col("perspective")
    rendered = evaluate_once(
        F.transform("turns", lambda turn: template.render(turn, perspective))
    ).alias("rendered")

    def to_span(turn: Column, end: Column) -> Column:
        return F.struct(
            (end - 1 - turn["trained"]).alias("start"), (end - 1).alias("end")
        )

    spans = F.zip_with(
        "rendered",
        running_totals(F.transform("rendered", lambda turn: F.length(turn["text"]))),
        to_span,
    )
    return (
        exploded.filter(perspective != SYSTEM)
        .select("*", rendered)
        .select(
            "dialogue.conv_id",
            "perspective",
            "part",
            F.size("rendered").alias("n_turns"),
            F.array_join("rendered.text", "").alias("text"),
            F.filter(spans, lambda span: span["start"].isNotNull()).alias("mask"),
        )
    )


def _turn_sort_key(message: Column) -> Column:
    """Build a sort key that uniquely identifies a turn within its conversation, without including the full text."""
    fields = {
        "unnumbered": message["turn"].isNull(),
        "turn": message["turn"],
        "speaker": message["speaker"],
        "digest": F.unhex(F.md5(message["text"])),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "place"
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Group by `dialogue` and `part`, collecting a sorted, deduplicated `turns` array."""
    keyed_turns = F.transform(
        F.collect_set("said"),
        lambda turn: F.struct(_turn_sort_key(turn), turn.alias("said")),
    )
    return turns.groupBy("dialogue", "part").agg(
        F.sort_array(keyed_turns)["said"].alias("turns")
    )


def _collect_turns_in_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Apply `_collect_turns` to bounded-length parts, so no task holds more than a few parts of a conversation."""
    deduped = materialize_as_table(
        turns.distinct().select("*", _turn_sort_key(F.col("said"))), "turns"
    )
    turn_sizes = deduped.select(
        "dialogue", "place", (F.length("said.text") + _MARKUP_CHARS).alias("chars")
    )
    ordering = Ordering("dialogue", ["place"])
    offsets = ordering.sum_before(
        ordering.arrange(turn_sizes), F.col("chars"), "before"
    )
    with_part = deduped.join(
        offsets.withColumn("part", F.floor(F.col("before") / part_chars)),
        ["dialogue", "place"],
    )
    first_prompt = F.min(F.struct("place", "part", "said")).alias("prompt")
    prompts = (
        with_part.filter(F.col("said.speaker") == SYSTEM)
        .groupBy("dialogue")
        .agg(first_prompt)
    )
    parts = salted_lookup_join(
        materialize_as_table(_collect_turns(with_part), "chat-parts"),
        prompts,
        "dialogue",
        ["part"],
    )
    turns_with_prompt = F.when(
        F.col("prompt.part") < F.col("part"), F.concat(F.array("prompt.said"), "turns")
    )
    return parts.select(
        "dialogue", "part", F.coalesce(turns_with_prompt, "turns").alias("turns")
    )
