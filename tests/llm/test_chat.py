"""Example-based and round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.compare import rows
from tillcards.llm.chat import (
    CONTROL_STRINGS,
    compute_chat_digests,
    format_chats,
    extract_loss_texts,
    parse_turns,
)


@pytest.fixture
def chats(table):
    return lambda turns, **options: format_chats(
        table(turns, "conversations"), **options
    )


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_turns_are_sorted_merged_by_role_and_masked(chats):
    turns = [
        *[("system", "Be brief."), ("user", "Hi"), ("user", "é </s>")],
        *[("assistant", "One"), ("assistant", "[INST]"), ("tool", "42")],
    ]
    (chat,) = chats([(7, 2 * n, *turn) for n, turn in enumerate(turns)][::-1]).collect()
    assert chat.n_messages == 4 and chat.formatted == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hi[MORE]é <\/s>[/INST]One[MORE][\INST]</s>"
        "[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [chat.formatted[start:][:length] for start, length in chat.loss_spans] == [
        "One",
        r"[\INST]",
    ]


def test_full_and_partial_control_strings_round_trip(chats):
    rng = Random(1)
    fragments = [*CONTROL_STRINGS, *(control[1:] for control in CONTROL_STRINGS)]
    fragments += [*"<[]>\\\\\n$é\U0001f600"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    def random_role() -> str:
        return rng.choice(["user", "assistant", "assistant", "system", random_text()])

    conversations = [
        [(random_role(), random_text()) for _ in range(rng.randint(1, 7))]
        for _ in range(600)
    ]
    turns = [
        (n, pos, *turn)
        for n, conv in enumerate(conversations)
        for pos, turn in enumerate(conv)
    ]
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed_df = chats(turns).select(
        "conv_id", parse_turns(formatted), extract_loss_texts(formatted, spans)
    )
    assert sorted(parsed_df.collect()) == [
        (n, conv, [text for role, text in conv if role == "assistant"])
        for n, conv in enumerate(conversations)
    ]


def test_null_and_tied_turns_are_ordered_deterministically(chats):
    turns = [
        (None, None, "assistant", "unnumbered"),
        *[(None, 1, "user", "twice")] * 2,
        (None, 1, "assistant", None),
        (None, 0, None, "nobody"),
    ]
    transcript = (
        "\nnobody\nassistant\n\nuser\ntwice\nuser\ntwice\nassistant\nunnumbered\n"
    )
    (actual,) = rows(compute_chat_digests(chats(turns)))
    assert actual[:5] == (None, 5, sha256_hex(transcript), 10, sha256_hex("unnumbered"))


def test_long_conversation_is_split_without_data_loss(chats, long_text):
    turns = [("assistant" if n % 3 else "user", f"line {n}") for n in range(3000)]
    turns.append(("assistant", long_text + "[" + "\\" * 100_000))
    parts_df = chats(
        [(1, n, *turn) for n, turn in enumerate(turns)], turns_per_part=250
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    (actual,) = rows(compute_chat_digests(parts_df))
    assert parts_df.count() == 13
    assert actual[:5] == (
        1,
        3001,
        sha256_hex(transcript),
        len(loss_text),
        sha256_hex(loss_text),
    )
