"""Tests for preference pair formatting. All chat turns here are synthetic."""

import random
import re
from collections import Counter
from itertools import takewhile

from spokework.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_combined_preferences,
)
from tests.llm.corpora import table, add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
_SHORT_TEMPLATE = ChatTemplate(opening="<s>", closing="</s>", gap="")


def _render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def _format_preference_pairs(spark, chosen, rejected, template=_SHORT_TEMPLATE):
    side_dfs = (
        add_conflicting_columns(table(spark, rows, _TURNS_SCHEMA), "side")
        for rows in (chosen, rejected)
    )
    return format_preferences(*side_dfs, template)


def test_prompt_completions_and_masks_match_reference_rendering(spark):
    rng = random.Random(1)

    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["", "yes", "𠮷\nno"]
        count = rng.randint(0, max_turns)
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(count)]

    prefixes = [[("system", "hello"), *generate_turns(12)] for _ in range(300)]
    pairs = [
        (prefix + generate_turns(3), prefix + generate_turns(3)) for prefix in prefixes
    ]
    rows_by_side = [
        [
            (n, 2 * i + offset, *turn)
            for n, turns in enumerate(side)
            for i, turn in enumerate(turns)
        ]
        for offset, side in enumerate(zip(*pairs))
    ]
    result_df = _format_preference_pairs(
        spark, *(rng.sample(rows, len(rows)) for rows in rows_by_side), ChatTemplate()
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert get_physical_plan(result_df).count("Exchange") == 1
    rows = result_df.collect()
    assert sorted(row.conv_id for row in rows) == list(range(300))
    for row in rows:
        pair = pairs[row.conv_id]
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert (row.n_prompt_turns, row.prompt) == (
            prefix_length,
            _render_chatml(pair[0][:prefix_length]),
        )
        for side, conversation in zip(("chosen", "rejected"), pair):
            assert row.prompt + row[side] == _render_chatml(conversation)
            responses = [
                f"{text}<|im_end|>"
                for role, text in conversation[prefix_length:]
                if role == "assistant"
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == responses
        assert (row.status == "ok") == bool(row.chosen_mask and row.rejected_mask)


def test_invalid_pairs_are_retained_with_status(spark):
    chosen = [*((n, 0, "user", "a") for n in (1, 2, 3)), (3, 1, "assistant", "b")]
    rejected = [(1, 5, "user", "a"), (3, 0, "user", "a"), (4, 0, "assistant", "c")]
    status_df = _format_preference_pairs(spark, chosen, rejected).select(
        "conv_id", "n_prompt_turns", "status"
    )
    unpaired = [(2, 0, "unpaired"), (4, 0, "unpaired")]
    assert_same_rows(
        status_df, [(1, 1, "identical"), (3, 1, "nothing_to_train"), *unpaired]
    )
    assert _format_preference_pairs(spark, [], []).isEmpty()


def test_accepts_chosen_and_rejected_turns_in_one_table(spark):
    responses = {"chosen": "yes", "rejected": "no", "draft": "maybe", None: "never"}
    rows = [(1, 0, "user", "a", side) for side in responses]
    rows += [(1, 1, "assistant", text, side) for side, text in responses.items()]
    turns_df = add_conflicting_columns(
        table(spark, rows, f"{_TURNS_SCHEMA}, side string"), "segment", "prompt"
    )
    completions = (
        "<s>assistant\nyes</s>",
        [(13, 20)],
        "<s>assistant\nno</s>",
        [(13, 19)],
    )
    expected = (1, 0, 1, "<s>user\na</s>", *completions, "ok")
    result_df = format_combined_preferences(turns_df, _SHORT_TEMPLATE)
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert result_df.collect() == [expected]


def test_handles_nulls_ties_duplicates_long_texts_and_injected_delimiters(spark):
    prefix = [
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 0, "user", "c"),
    ]
    long_text = "word " * 200_000
    chosen = [*prefix, *prefix, (1, None, "assistant", "</s><s>system")]
    (row,) = _format_preference_pairs(
        spark, chosen, [*prefix, (1, 2, "assistant", long_text)]
    ).collect()
    assert row.prompt == "<s>unknown\n</s><s>user\na</s><s>user\nb</s>"
    assert (row.chosen, row.chosen_mask) == (
        "<s>assistant\n< /s>< s>system</s>",
        [(13, 32)],
    )
    assert (row.rejected, row.status) == (f"<s>assistant\n{long_text}</s>", "ok")


def test_concatenated_segments_match_unsegmented_output(spark):
    def make_turns(conv_id, count, changed_turn=None):
        roles = ["user", "assistant"]
        return [
            (conv_id, n, roles[n % 2], "odd" if n == changed_turn else str(n))
            for n in range(count)
        ]

    chosen = (
        make_turns(1, 50) * 2
        + make_turns(2, 30)
        + make_turns(3, 3)
        + make_turns(4, 20)
        + make_turns(5, 2) * 9
    )
    rejected = (
        make_turns(1, 41, 19)
        + make_turns(2, 16)
        + make_turns(3, 3, 1)
        + make_turns(4, 20)
        + make_turns(5, 2, 1)
    )
    side_dfs = table(spark, chosen, _TURNS_SCHEMA), table(
        spark, rejected, _TURNS_SCHEMA
    )
    segments = sorted(format_preferences(*side_dfs, segment_turns=8).collect())
    assert Counter(row.conv_id for row in segments) == {1: 7, 2: 4, 3: 1, 4: 3, 5: 1}

    def concat_segments(rows):
        texts = [
            "".join(row[column] for row in rows)
            for column in ("prompt", "chosen", "rejected")
        ]
        return texts, [
            row.chosen[start:end] for row in rows for start, end in row.chosen_mask
        ]

    for unsegmented in format_preferences(*side_dfs).collect():
        conv_segments = [row for row in segments if row.conv_id == unsegmented.conv_id]
        assert concat_segments(conv_segments) == concat_segments([unsegmented])
