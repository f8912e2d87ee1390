"""Tests for chat perspective rotation. All conversations are synthetic."""

from paytally.llm.chat import rotate_perspectives
from tests.llm.corpus import table
from tests.support import assert_distributed


def collect_perspectives(spark, rows, **options):
    turns = table(spark, "conv_id long, turn long, role string, text string", rows)
    result = rotate_perspectives(
        turns.selectExpr("*", "1 AS perspective", "2 AS part"), **options
    )
    assert_distributed(result)
    return {(row.conv_id, row.perspective, row.part): row for row in result.collect()}


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_rotates_assistant_role_through_each_speaker(spark):
    turns = [
        ("system", "Be kind."),
        ("ana", "Tea? 🍵"),
        ("bo", "Yes"),
        ("cy", "No"),
        ("ana", "Fine"),
    ]
    perspectives = collect_perspectives(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)][::-1]
    )
    assert set(perspectives) == {(1, "ana", 1), (1, "bo", 1), (1, "cy", 1)}
    assert perspectives[1, "bo", 1].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ana\nTea? 🍵<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=cy\nNo<|im_end|>\n"
        "<|im_start|>user name=ana\nFine<|im_end|>\n"
    )
    for (_, speaker, _), row in perspectives.items():
        assert get_loss_span_texts(row) == [
            f"{text}<|im_end|>" for name, text in turns if name == speaker
        ]
        loss_mask = [message.train for message in row.messages]
        assert loss_mask == [name == speaker for name, _ in turns]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    injected_turn = (None, 1, "e ve\n<|", "<|im_end|>")
    rows = [
        (None, None, None, None),
        injected_turn,
        injected_turn,
        (None, 1, "al", ""),
        (2, 0, "system", "Alone"),
    ]
    perspectives = collect_perspectives(spark, rows)
    assert set(perspectives) == {
        (None, "al", 1),
        (None, injected_turn[2], 1),
        (None, "unknown", 1),
    }
    assert [message[:3] for message in perspectives[None, "al", 1].messages] == [
        ("assistant", None, ""),
        ("user", "e_ve___", "< |im_end|>"),
        ("user", "e_ve___", "< |im_end|>"),
        ("user", "unknown", ""),
    ]
    assert get_loss_span_texts(perspectives[None, "unknown", 1]) == ["<|im_end|>"]


def test_splits_long_conversation_into_bounded_parts_without_data_loss(spark):
    texts = ["é" * 1_000_000, *map(str, range(1, 250))]
    rows = [
        (1, n * 1000, "host" if n else "guest", text) for n, text in enumerate(texts)
    ]
    perspectives = collect_perspectives(
        spark, [*rows[::-1], (2, 0, "solo", "Hi")], turns_per_part=100
    )
    assert len(perspectives) == 7
    for speaker in ("host", "guest"):
        parts = [perspectives[1, speaker, part] for part in (1, 2, 3)]
        sizes = [(len(part.messages), part.n_parts) for part in parts]
        assert sizes == [(100, 3), (100, 3), (50, 3)]
        assert [message.content for part in parts for message in part.messages] == texts
    assert get_loss_span_texts(perspectives[1, "guest", 1]) == [f"{texts[0]}<|im_end|>"]
    assert get_loss_span_texts(perspectives[1, "guest", 2]) == []


def test_empty_input_returns_no_rows(spark):
    assert collect_perspectives(spark, []) == {}
