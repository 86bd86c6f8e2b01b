"""Format conversations as training text with a loss mask, using only Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[MORE]Are you there?[/INST]Yes.</s>

Consecutive turns with the same role are merged into one message, separated by `[MORE]`. Roles other
than system, user and assistant are rendered as `[ROLE]name[TEXT]...[/ROLE]`. Control strings in the
text are escaped with a backslash after their first character, which prevents turn injection and
lets `parse_turns` recover the input exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tillcards.llm.corpus import broadcast_if_small, text_or_empty

# Chat template: each role's opening and closing delimiters, and the other control strings.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
BEGIN = "<s>"
MORE = "[MORE]"
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"

OPENING_DELIMITERS = [opener for opener, _ in ROLE_DELIMITERS.values() if opener]
CLOSING_DELIMITERS = [*(closer for _, closer in ROLE_DELIMITERS.values()), END_ROLE]
CONTROL_STRINGS = [BEGIN, MORE, ROLE, TEXT, *OPENING_DELIMITERS, *CLOSING_DELIMITERS]
LOSS_ROLE = "assistant"

MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def format_chats(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Apply the chat template to rows of `conv_id, turn, role, text`, ignoring other columns.

    Returns `conv_id`, `part`, `n_messages`, `formatted` and `loss_spans`, the zero-based code point
    spans of assistant text in `formatted`. Conversations are split every `turns_per_part` turn
    numbers to bound task memory. Each part is a separate row with its own `<s>`.

    Null texts and roles become empty strings. Rows with a null `conv_id` form one conversation, and
    those with a null `turn` form a final part whose `part` is null. Turns with duplicate numbers
    are all kept, ordered by role and text. Empty input produces an empty result.
    """
    role = coalesce("role", lit(""))
    turn = struct("turn", role.alias("role"), escape(text_or_empty()).alias("text"))
    part = floor(col("turn") / turns_per_part)
    return (
        turns.select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn(
            "messages", aggregate("turns", array().cast(MESSAGES_SCHEMA), _add_turn)
        )
        .withColumn("pieces", flatten(transform("messages", _pieces)))
        .select(
            "conv_id",
            "part",
            size("messages").alias("n_messages"),
            _concat_pieces(col("pieces")).alias("formatted"),
            _loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's `role` and `text`, splitting merged turns."""
    boundary_pattern = f"(?<={'|'.join(map(re.escape, CLOSING_DELIMITERS))})(?!\\z)"
    messages = split(substr(formatted, lit(len(BEGIN) + 1)), boundary_pattern)
    return flatten(transform(messages, _parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the output of `format_chats`.

    Consumers can use these to verify that formatting was lossless. `turns_sha256` hashes each turn
    as role, newline, text, newline, and `loss_sha256` hashes the text in the loss spans. Partial
    digests cannot be combined, so multi-part conversations are collected into one row for hashing.
    Single-part conversations are hashed before the aggregation.
    """
    later_parts = chats.filter("part IS DISTINCT FROM 0")
    multipart_ids = broadcast_if_small(
        later_parts.selectExpr("struct(conv_id) AS long").distinct()
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    text_cols = {
        "transcript": array_join(lines, ""),
        "learned": array_join(
            extract_loss_texts(col("formatted"), col("loss_spans")), ""
        ),
    }
    is_multipart = isnotnull("long")

    def compute_digest(col_name: str) -> Column:
        piece = (
            when(is_multipart, col(col_name))
            .otherwise(sha2(col_name, 256))
            .alias("piece")
        )
        pieces = sort_array(collect_list(struct(isnull("part"), "part", piece)))
        concatenated = array_join(pieces["piece"], "")
        return when(is_multipart, sha2(concatenated, 256)).otherwise(concatenated)

    return (
        chats.join(multipart_ids, expr("struct(conv_id) = long"), "left")
        .withColumn("turns", parse_turns(col("formatted")))
        .withColumns(text_cols)
        .groupBy("conv_id", "long")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            compute_digest("transcript").alias("turns_sha256"),
            F.sum(F.length("learned")).alias("loss_chars"),
            compute_digest("learned").alias("loss_sha256"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("long")
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each control string's first character, even if already escaped."""
    return regexp_replace(text, rf"([<\[]){_control_string_lookahead()}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, rf"([<\[])\\{_control_string_lookahead()}", "$1")


def _control_string_lookahead() -> str:
    return rf"(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"


def _add_turn(messages: Column, turn: Column) -> Column:
    """Append a turn to the last message if their roles match; otherwise start a new message."""
    last = try_element_at(messages, lit(-1))
    same_role = last["role"] == turn["role"]
    preceding = when(same_role, F.slice(messages, 1, size(messages) - 1)).otherwise(
        messages
    )
    text = array(turn["text"])
    texts = when(same_role, concat(last["texts"], text)).otherwise(text)
    return concat(
        preceding, array(struct(turn["role"].alias("role"), texts.alias("texts")))
    )


def _pieces(message: Column) -> Column:
    """Return each text in a message with its surrounding control strings and loss flag."""
    role, texts = message["role"], message["texts"]
    opener, closer = concat(lit(ROLE), escape(role), lit(TEXT)), lit(END_ROLE)
    for role_name, (role_opener, role_closer) in ROLE_DELIMITERS.items():
        opener = when(role == role_name, role_opener).otherwise(opener)
        closer = when(role == role_name, role_closer).otherwise(closer)
    return transform(
        texts,
        lambda text, index: struct(
            when(index == 0, opener).otherwise(MORE).alias("before"),
            text.alias("text"),
            when(index == size(texts) - 1, closer).otherwise("").alias("after"),
            (role == LOSS_ROLE).alias("learned"),
        ),
    )


def _concat_pieces(pieces: Column) -> Column:
    texts = transform(pieces, lambda x: concat(x["before"], x["text"], x["after"]))
    return concat(lit(BEGIN), array_join(texts, ""))


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["end"] + F.length(piece["before"])
        length = F.length(piece["text"])
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(piece["learned"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        end = start + length + F.length(piece["after"])
        return struct(end.alias("end"), spans.alias("spans"))

    initial = struct(
        lit(len(BEGIN)).alias("end"), array().cast(SPANS_SCHEMA).alias("spans")
    )
    return aggregate(pieces, initial, accumulate_spans, lambda acc: acc["spans"])


def _parse_message(message: Column) -> Column:
    # Messages without an opening delimiter have the assistant role.
    custom_role = substr(substring_index(message, TEXT, 1), lit(len(ROLE) + 1))
    role = when(message.startswith(ROLE), unescape(custom_role)).otherwise(LOSS_ROLE)
    for role_name, (opener, _) in ROLE_DELIMITERS.items():
        if opener:
            role = when(message.startswith(opener), role_name).otherwise(role)
    delimiter_pattern = "|".join(
        map(re.escape, OPENING_DELIMITERS + CLOSING_DELIMITERS)
    )
    body = regexp_replace(substring_index(message, TEXT, -1), delimiter_pattern, "")
    return transform(
        split(body, re.escape(MORE)),
        lambda text: struct(role.alias("role"), unescape(text).alias("text")),
    )
