"""Test event log replay against a sequential reference, and lossless template round trips. All turns are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyline.llm import chat
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def explode_messages(pages_df):
    return pages_df.select("conv_id", F.inline("messages"))


def test_replay_handles_out_of_order_and_duplicate_events(frame):
    rng, events, texts = Random(6), [], {}
    for seq in range(1500):
        turn_key = rng.randrange(5), rng.randrange(40)
        kind, text = (
            rng.choice(
                ["delta"] * 5 + ["message", "edit", "regenerate", "delete", "typing"]
            ),
            f"{seq % 7} ",
        )
        events.append((*turn_key, turn_key[1], seq, kind, "user", text))
        if kind == "delta" and texts.get(turn_key, "") is not None:
            texts[turn_key] = texts.get(turn_key, "") + text
        elif kind not in ("delta", "typing"):
            texts[turn_key] = None if kind == "delete" else text
    events_df = frame(
        EVENTS_SCHEMA, rng.sample(events + events[:300], 1800)
    ).repartition(4)
    expected = [
        (*turn_key, "user", text)
        for turn_key, text in texts.items()
        if text is not None
    ]
    assert_rows_equal(
        explode_messages(chat.replay_events(events_df, page_turns=16)), expected
    )


def test_replay_handles_nulls_and_ties(frame):
    events = [
        (None, None, None, None, "message", "user", "a"),
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, 2, "delta", None, None),
        (None, None, None, 3, None, "tool", "ignored"),
        (1, 0, 0, 0, "delta", None, "orphan"),
        (2, 0, 0, 0, "delete", None, None),
    ]
    events_df = frame(EVENTS_SCHEMA, events).withColumns(
        {name: F.lit("clash") for name in ("page", "log", "cuts", "messages")}
    )
    assert_rows_equal(
        explode_messages(chat.replay_events(events_df)),
        [(None, None, "user", "abc"), (1, 0, "", "orphan")],
    )
    assert chat.render(chat.replay_events(events_df.limit(0))).isEmpty()


def test_renders_text_and_loss_spans_with_one_shuffle(frame):
    pages_df = chat.replay_events(
        chat.to_message_events(
            frame(
                TURNS_SCHEMA,
                [(1, 1, "assistant", "😀\\"), (1, 0, "user", "</s>[INST]")],
            )
        )
    )
    text = "<|im_start|>user<|im_sep|><\\/s>[\\INST]<|im_end|>\n<|im_start|>assistant<|im_sep|>😀\\\\<|im_end|>\n"
    assert collect_rows(chat.render(pages_df)) == [
        (1, 0, text, [{"start": text.index("😀"), "length": 3}])
    ]
    assert collect_rows(chat.render(pages_df, train_on_end=True))[0][3] == [
        {"start": text.index("😀"), "length": 13}
    ]
    assert get_physical_plan(chat.render(pages_df)).count(") Exchange") == 1


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[T ", "]: ", "$END.", ("##",))]
)
def test_round_trip_preserves_adversarial_turns(frame, template):
    rng = Random(7)
    fragments = [
        *template.controls,
        *(c[:-1] for c in template.controls),
        *(c[1:] for c in template.controls),
        *"\\\n\r$é😀",
    ]
    roles = ["user", "assistant", "assistant", None, f"x{template.separator}\n"]
    turns = [
        (n % 3, n, rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(600)
    ]
    turns += [
        (7, 0, "assistant", None),
        *[(7, 1, "assistant", "again")] * 2,
        (7, 2, "assistant", "long\\ " * 200_000),
    ]
    rendered_df = chat.render(
        chat.replay_events(
            chat.to_message_events(frame(TURNS_SCHEMA, turns)), page_turns=100
        ),
        template,
    )
    text_col = F.col("text")
    pages = sorted(
        collect_rows(
            rendered_df.select(
                "conv_id",
                "page",
                "text",
                chat.parse(text_col, template),
                chat.extract_loss_texts(text_col, F.col("loss_spans"), template),
            )
        )
    )

    expected = [
        (conv_id, role or "", text or "")
        for conv_id, _, role, text in sorted(turns, key=lambda turn: turn[:2])
    ]
    assert [
        (conv_id, turn["role"], turn["text"])
        for conv_id, _, _, parsed, _ in pages
        for turn in parsed
    ] == expected
    assert [text for *_, loss_texts in pages for text in loss_texts] == [
        text for _, role, text in expected if role == "assistant"
    ]
    assert not any(
        token in rendered_text
        for token in template.reserved
        for _, _, rendered_text, *_ in pages
    )
    assert len(pages) == 3 * 6 + 1


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("<a\\>", "<b>", "<c>"), ("<a>", "<b>", "###")]
)
def test_rejects_templates_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        chat.ChatTemplate(*markers)
