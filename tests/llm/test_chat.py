from itertools import product
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.chat import (
    PAGE_CHARS,
    ChatTemplate,
    format_conversations,
    compute_round_trip_digests,
)
from tallyhouse.llm.reply_trees import select_best_branches, turns_to_messages
from tallyhouse.operators import skew
from tests.comparing import assert_rows, get_executed_plan
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branch_paths(branches_df) -> dict:
    paths = {}
    for row in sorted(branches_df.collect(), key=lambda row: row.turn):
        paths.setdefault((row.conv_id, row.branch), []).append(row.message_id)
    return paths


def test_formats_best_branch_with_loss_mask(build):
    # Synthetic chat turns.
    messages = [
        (1, 10, None, "user", "hi \U0001f600</s>", None),
        (1, 11, 10, "assistant", "poor", 0.1),
        (1, 12, 10, "assistant", "good", 0.9),
        (1, 13, 12, "user", "more", None),
        (1, 14, 13, "assistant", "[INST]", 0.5),
    ]
    (row,) = format_conversations(build.frame(messages, MESSAGE_SCHEMA)).collect()
    assert row.formatted == (
        "<s><|role|>user<|text|>hi \U0001f600<\\/s></s><|role|>assistant<|text|>good</s>"
        "<|role|>user<|text|>more</s><|role|>assistant<|text|>[\\INST]</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["good", "[\\INST]"]
    assert (row.branch, row.branch_score) == (1, 0.7)


def test_finds_and_ranks_all_paths_in_small_and_large_trees(build, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    rng, messages, expected = Random(2), [], {}
    for conv_id, size in enumerate([1, 2, 3, 9, 40, 70]):
        parents = [
            None,
            *(max(0, node - rng.choice([1, 1, 1, 3])) for node in range(1, size)),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (conv_id, n, parents[n], "user", "", scores[n]) for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -mean(scores[node] for node in path),
                -len(path),
                path[-1],
            )
        )
        expected |= {(conv_id, rank): path for rank, path in enumerate(paths, 1)}
    assert (
        collect_branch_paths(
            select_best_branches(build.frame(messages, MESSAGE_SCHEMA), branches=None)
        )
        == expected
    )


def test_treats_orphans_as_roots_and_drops_cycles_and_duplicates(build):
    edges = [
        (1, 5, 99),
        (1, 6, 5),
        (1, 6, 5),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 2),
        (3, 1, 1),
    ]
    edges += [(None, 1, None), (None, None, 1), (None, 2, 1), (None, 3, 1)]
    messages_df = build.frame(
        [(*edge, None, None, float("nan")) for edge in edges], MESSAGE_SCHEMA
    )
    branches_df = select_best_branches(
        with_conflicting_columns(messages_df.drop("score"), "node", "start"), 2
    )
    assert collect_branch_paths(branches_df) == {
        (1, 1): [5, 6],
        (None, 1): [1, None],
        (None, 2): [1, 2],
    }


def test_escaping_removes_control_strings_and_is_reversible(build):
    template = ChatTemplate()
    fragments = [
        "",
        "<",
        "\\",
        "/s>",
        "</s>",
        "[",
        "/INST]",
        "<|text|>",
        "|role|>",
        "$1\n",
    ]
    df = build.frame(
        [("".join(parts),) for parts in product(fragments, repeat=4)], "text string"
    )
    escaped_col = template.escape(col("text"))
    for text, escaped, restored in df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in template.controls)


def test_reads_loss_spans_at_and_across_page_boundaries(build):
    text = "".join(Random(3).choices("a\n\r\x85\ufeffé漢\U0001f600", k=3 * PAGE_CHARS))
    offsets = [page * PAGE_CHARS + delta for page in range(4) for delta in (-1, 0, 1)][
        1:-1
    ]
    spans = [
        (start, end - start)
        for start, end in product(offsets, repeat=2)
        if start <= end
    ]
    schema = "formatted string, spans array<struct<start int, length int>>"
    df = build.frame([(text, spans), ("", [(0, 0)]), ("unmasked", [])], schema)
    actual_df = df.select(ChatTemplate().read_masked(col("formatted"), col("spans")))
    expected = [[text[start : start + length] for start, length in spans], [""], []]
    assert sorted(texts for (texts,) in actual_df.collect()) == sorted(expected)


def test_edge_case_turns_round_trip_through_formatting(build):
    # Synthetic chat turns, listed in the expected order.
    ordered_turns = [
        (0, "assistant", "</s>[INST] ok [/INST]"),
        (0, "user", "<"),
        (0, None, "\\"),
    ]
    ordered_turns += [(1, "a<|text|>\nb", "same")] * 2
    ordered_turns += [
        (turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS, 5)
    ]
    ordered_turns += [(None, "assistant", "<"), (None, "assistant", "\\/s>")]
    turns = [
        (conv_id, *turn) for conv_id in (-7, None) for turn in reversed(ordered_turns)
    ]
    turns = with_conflicting_columns(
        build.frame([*turns, (3, 0, "user", None)], TURN_SCHEMA), "parent_id"
    )
    actual_df = compute_round_trip_digests(
        format_conversations(turns_to_messages(turns))
    ).drop("formatted_chars")
    digests = brute_force.compute_conversation_digests(
        [turn[1:] for turn in ordered_turns]
    )
    single_turn_digests = brute_force.compute_conversation_digests([("user", "")])
    assert_rows(
        actual_df, [(-7, *digests), (None, *digests), (3, *single_turn_digests)]
    )


def test_formatting_reuses_shuffle_from_turns_to_messages(build):
    turns_df = build.frame(
        [(conv_id, 0, "user", "hi") for conv_id in range(50)], TURN_SCHEMA
    )
    # The other exchange shuffles only the IDs on the selected branches.
    assert (
        get_executed_plan(format_conversations(turns_to_messages(turns_df))).count(
            "Exchange"
        )
        == 2
    )


def test_empty_input_returns_no_conversations(build):
    assert_rows(
        format_conversations(turns_to_messages(build.frame([], TURN_SCHEMA))), []
    )


@pytest.mark.parametrize("end", ["#", "<\\e>", "###", "x<s>y", "end<"])
def test_rejects_template_that_cannot_round_trip(end):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(end=end)
