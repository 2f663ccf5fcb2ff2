"""Chat formatting by event-sourced reconstruction, using only Spark SQL expressions.

An event log records how each message was sent, streamed, edited, regenerated or deleted. `replay_events` rebuilds
the final messages from the log, and `render` formats them as training text with a loss mask. `parse` and
`extract_loss_texts` recover the original content from the rendered text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once

PAGE_TURNS = 256
_REPLACING_KINDS = ("message", "edit", "regenerate")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `start`, the role, `separator`, the text, `end` and a newline.

    Within roles and texts, these markers and the `reserved` strings are escaped with a backslash after their first
    character, and backslashes are doubled. This prevents content from injecting a turn and is always reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control strings used by other common templates and tokenizers.
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        markers = (self.start, self.separator, self.end)
        if any(
            other.startswith(marker[i:])
            for marker in markers
            for i in range(1, len(marker))
            for other in markers
        ):
            raise ValueError(
                "No marker may begin with the ending of a marker, or a text could complete it."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in `text`."""
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def page_for_turn(turn_col: str = "turn", page_turns: int = PAGE_TURNS) -> Column:
    """Return the conversation page number for a turn. Pages preserve turn order, and a null turn has a null page."""
    return F.expr(f"`{turn_col}` DIV {page_turns}")


def to_message_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns `(conv_id, turn, role, text)` to one `message` event per row, including duplicates."""
    key_cols = [
        F.monotonically_increasing_id().alias("message_id"),
        F.lit(0).alias("seq"),
    ]
    return turns_df.select(
        "conv_id", "turn", *key_cols, F.lit("message").alias("kind"), "role", "text"
    )


def replay_events(events_df: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Replay an event log into `conv_id`, `page` and the page's final `messages`, each with `turn`, `role` and `text`.

    The input columns are `conv_id`, the message's `turn` and `message_id`, and the event's sequence number `seq`,
    `kind`, `role` and `text`. A `delta` appends its text; `message`, `edit` and `regenerate` overwrite the text;
    `delete` removes the message until one of those three follows. Unknown and null kinds are ignored.

    The log is shuffled once, by conversation and page of `page_turns` turn numbers, so long conversations are
    distributed across tasks. Redelivered events are deduplicated. Ties on `seq` are broken by kind, role and text,
    and ties on `turn` by role and text. A null `seq` sorts first, a null text is treated as empty, and a null role
    keeps the previous role (initially empty). Null ids are treated as ordinary keys. Other columns are dropped, as are
    pages with no messages.
    """
    event = F.struct(
        F.struct("turn", "message_id").alias("of"), "seq", "kind", "role", "text"
    )
    valid_df = events_df.filter(
        F.col("kind").isin(*_REPLACING_KINDS, "delta", "delete")
    )
    pages_df = valid_df.groupBy(
        "conv_id", page_for_turn("turn", page_turns).alias("page")
    )
    pages_df = pages_df.agg(F.sort_array(F.collect_set(event)).alias("log"))

    log = F.col("log")
    indices = F.sequence(F.lit(0), F.size(log))
    pages_df = with_columns_evaluated_once(
        pages_df,
        cuts=F.filter(
            indices, lambda i: ~F.get(log, i)["of"].eqNullSafe(F.get(log, i - 1)["of"])
        ),
    )
    starts, ends = (
        F.slice("cuts", position, F.size("cuts") - 1) for position in (1, 2)
    )
    messages = F.zip_with(
        starts,
        ends,
        lambda start, end: _final_message(F.slice(log, start + 1, end - start)),
    )
    pages_df = with_columns_evaluated_once(
        pages_df, messages=F.sort_array(F.array_compact(messages))
    )
    return pages_df.filter(F.size("messages") > 0).select("conv_id", "page", "messages")


def _final_message(events: Column) -> Column:
    def build_state(turn: Column, role: Column, text: Column) -> Column:
        return F.struct(
            turn.cast("long").alias("turn"), role.alias("role"), text.alias("text")
        )

    def apply_event(message: Column, event: Column) -> Column:
        # Null text marks a deleted message and stays null when later deltas are appended.
        prefix = F.when(event["kind"].isin(*_REPLACING_KINDS), "").when(
            event["kind"] == "delta", message["text"]
        )
        text = F.concat(prefix, F.coalesce(event["text"], F.lit("")))
        return build_state(
            event["of"]["turn"], F.coalesce(event["role"], message["role"]), text
        )

    initial_state = build_state(F.lit(None), F.lit(""), F.lit(""))
    return F.aggregate(
        events,
        initial_state,
        apply_event,
        lambda message: F.when(message["text"].isNotNull(), message),
    )


def render(
    pages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_on_end: bool = False,
) -> DataFrame:
    """Render the output of `replay_events` as `conv_id`, `page`, `text` and `loss_spans`.

    Concatenating a conversation's pages gives its full text. Each span holds the zero-based `start` and `length`, in
    code points, of a message body whose role is in `trained_roles`. With `train_on_end`, the span also covers the
    end-of-turn marker.
    """

    def format_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.start),
            template.escape(message["role"]),
            F.lit(template.separator),
        )
        is_trained = message["role"].isin(*template.trained_roles)
        return F.struct(
            header.alias("header"),
            template.escape(message["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["header"])
        length = F.length(turn["body"])
        span = F.struct(
            start.alias("start"),
            (length + train_on_end * len(template.end)).alias("length"),
        )
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + length + len(turn_suffix)).alias("chars"), spans.alias("spans")
        )

    turn_suffix = f"{template.end}\n"
    initial = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["body"], F.lit(turn_suffix))
    )
    return with_columns_evaluated_once(
        pages_df.select("conv_id", "page", "messages"),
        turns=F.transform("messages", format_message),
    ).select(
        "conv_id",
        "page",
        F.array_join(lines, "").alias("text"),
        F.aggregate("turns", initial, add_span)["spans"].alias("loss_spans"),
    )


def parse(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text into turns, each with its original `role` and `text`."""
    start, separator, end = map(
        re.escape, (template.start, template.separator, template.end)
    )
    roles, bodies = (
        F.regexp_extract_all(text, F.lit(f"(?s){start}(.*?){separator}(.*?){end}"), i)
        for i in (1, 2)
    )

    def build_turn(role: Column, body: Column) -> Column:
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(body).alias("text")
        )

    return F.zip_with(roles, bodies, build_turn)


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the rendered text covered by each loss span."""
    return F.transform(
        spans,
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )
