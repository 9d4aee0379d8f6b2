"""Rebuilding conversations from their event logs and rendering them for training, with built-in functions only.

An event has these columns:

- `conv_id`, `turn` and `message_id` name a message. Messages stand in the order of `turn`, then `message_id`.
- `seq` orders the events of a message, whatever order they were logged in.
- `kind` is `message` (it starts, with `text` so far), `delta` (`text` was streamed onto its end), `edit`
  (`text` replaces it), `regenerate` (it starts over from `text`) or `delete`.
- `role` is who speaks. The last one given counts.

The template is `<|im_start|>role`, a line break, the text, `<|im_end|>` and a line break for each message.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    isnull,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")

_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]
_EVENTS_PER_CHUNK = 1024


def escape(text: Column) -> Column:
    r"""Write `<|` as `<\|`, and add a backslash where some stand there already. Nothing else changes."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def events_from_turns(turns: DataFrame) -> DataFrame:
    """One `message` event for each finished row of `conv_id`, `turn`, `role` and `text`.

    Rows that share a turn, repeated ones too, are separate messages in the order of role and text.
    """
    same_turn = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    columns = (
        row_number().over(same_turn).alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
    )
    return turns.select("conv_id", "turn", *columns, "role", "text")


def _collect_sorted(*fields: Column | str) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _fold(events: DataFrame, *finer: Column) -> DataFrame:
    """Fold the events of each message, or of each `finer` stretch of them, into one event with the same effect."""
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind")).alias("precedence")
    ordered = sort_array(collect_set(struct("seq", precedence, "text", "role", "kind")))
    logs = events.groupBy(*_MESSAGE_KEYS, *finer).agg(ordered.alias("log"))
    restarts = transform(
        "log", lambda event, place: when(event["kind"] != "delta", place)
    )
    log = col("log")
    standing = logs.withColumn(
        "tail", F.slice(log, coalesce(array_max(restarts), lit(0)) + 1, F.size(log))
    )
    return standing.select(
        *_MESSAGE_KEYS,
        log[0]["seq"].alias("seq"),
        col("tail")[0]["kind"].alias("kind"),
        try_element_at(array_compact(log["role"]), lit(-1)).alias("role"),
        array_join("tail.text", "").alias("text"),
    )


def resolve_final_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """What the log leaves of each message: `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    The log is shuffled once, by conversation and `part`, a stretch of `turns_per_part` turns. So an endless
    conversation spreads over tasks, and an endless message is folded a bounded stretch of events at a time.

    An event that was delivered twice counts once, and one of a null or unknown kind not at all. Events that
    tie in `seq` go in the order of `KINDS`, then by text; a null `seq` comes first. Null texts and roles are
    empty. Null ids and turns are values like any other.
    """
    known = events.filter(col("kind").isin(*EVENT_KINDS)).withColumn(
        "part", floor(col("turn") / turns_per_part)
    )
    dealt = known.select(*_MESSAGE_KEYS, "seq", "kind", "role", "text").repartition(
        *_PART_KEYS
    )
    messages = _fold(_fold(dealt, floor(col("seq") / _EVENTS_PER_CHUNK))).filter(
        col("kind") != "delete"
    )
    return messages.select(
        *_MESSAGE_KEYS, coalesce("role", lit("")).alias("role"), "text"
    )


def format_conversations(
    events: DataFrame,
    turns_per_part: int = 256,
    learned_role: str = "assistant",
    learn_turn_end: bool = False,
) -> DataFrame:
    """The `final_messages` in the template: one row of `text` and `loss_spans` per `conv_id` and `part`.

    A loss span is the `start` (from 0) and `length`, in characters, of a message by `learned_role`, with its
    end mark if `learn_turn_end`. Texts are passed through `escape` and roles are URL-encoded, so that neither
    can forge a turn. Messages without a turn form the last part, which is null.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turns = resolve_final_messages(events, turns_per_part).withColumns(
        {"header": header, "text": escape(col("text"))}
    )
    size = length("header") + length("text") + len(TURN_END)
    end = F.sum(size).over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn", "message_id")
    )
    span = struct(
        (end - size + length("header")).cast("int").alias("start"),
        (length("text") + learn_turn_end * len(TURN_END.rstrip())).alias("length"),
    )
    placed = turns.withColumn("span", when(col("role") == learned_role, span))
    rendered = concat("header", "text", lit(TURN_END)).alias("rendered")
    parts = placed.groupBy(*_PART_KEYS).agg(
        _collect_sorted("turn", "message_id", rendered, "span").alias("turns")
    )
    text = array_join("turns.rendered", "")
    spans = array_compact("turns.span")
    return parts.select(*_PART_KEYS, text.alias("text"), spans.alias("loss_spans"))


def parse_turns(text: Column) -> Column:
    """The `role` and `text` of each message in a rendered text: the inverse of the template."""

    def parse(turn: Column) -> Column:
        role_and_text = split(left(turn, length(turn) - len(TURN_END)), "\n", 2)
        return struct(
            url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return transform(array_remove(split(text, rf"\Q{TURN_START}\E"), ""), parse)


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests per conversation, taken from the output of `format_conversations` alone.

    `turns_sha256` covers role, line break, text and line break of every turn; `loss_chars` and `loss_sha256`
    cover the unescaped text under the loss spans. A digest needs all of a conversation's text in one value.
    """
    turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    masked = transform(
        "loss_spans",
        lambda span: unescape(substring("text", span["start"] + 1, span["length"])),
    )
    parts = formatted.withColumn("turns", parse_turns(col("text"))).select(
        *_PART_KEYS,
        F.size("turns").alias("n_turns"),
        array_join(turns, "").alias("spoken"),
        array_join(masked, "").alias("learned"),
        length("text").alias("formatted_chars"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        _collect_sorted(isnull("part"), "part", "spoken", "learned").alias("parts"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    learned = array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.spoken", ""), 256).alias("turns_sha256"),
        length(learned).cast("long").alias("loss_chars"),
        sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
