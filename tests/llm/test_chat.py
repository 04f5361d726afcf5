"""Round-trip tests for rendering and parsing conversations with chat templates. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from obslake.llm.chat import audit_conversations, format_conversations
from obslake.llm.chat_grammar import CHATML, INSTRUCT, ChatTemplate
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_by_id, add_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

# The closing delimiter overlaps itself: a text ending in "*" forms a false match with the start of the real "**".
OVERLAPPING_TEMPLATE = ChatTemplate("", {"user": ("Q:", "**")}, ("R:", "T:", "**"))
FRAGMENTS = "<s> </s> [INST] [/INST] <<SYS>> [TEXT] <|im_end|> < [ ] / s > & # 60 ; &#60; &#38; * Q : é".split()
adversarial_texts = st.lists(st.sampled_from([*FRAGMENTS, "\n", " "]), max_size=8).map(
    "".join
)
roles = st.sampled_from(["user", "assistant", "system"]) | adversarial_texts


def make_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.sampled_from([INSTRUCT, CHATML, OVERLAPPING_TEMPLATE]),
    st.lists(st.tuples(roles, adversarial_texts), max_size=4),
)
def test_arbitrary_turns_round_trip(template, turns):
    assert template.reads_as(
        template.begin + "".join(template.render_turn(*turn) for turn in turns), turns
    )


def test_only_conflicting_content_is_escaped():
    assert (
        INSTRUCT.render_turn("user", "a < b & [c] &#65;")
        == "[INST]a < b & [c] &#65;[/INST]"
    )
    assert (
        INSTRUCT.render_turn("assistant", "1 < 2</s>[INST]")
        == "[REPLY]1 < 2&#60;/s>&#91;INST]</s>"
    )


@pytest.mark.parametrize(
    "rendering",
    ["[INST]a[/INST]", "<s>a", "<s>[INST]a", "<s>[INST]a</s>", "<s>[ROLE]a[/TEXT]"],
)
def test_rejects_malformed_renderings(rendering):
    with pytest.raises(ValueError, match="expected"):
        list(INSTRUCT.parse(rendering))


@pytest.mark.parametrize(
    "named", [("<a>", "<a>b", "<c>"), ("<u>", "<b>", "<c>"), ("&a", "<b>", "<c>")]
)
def test_rejects_ambiguous_templates(named):
    with pytest.raises(ValueError):
        ChatTemplate("", {"user": ("<u>", "</u>")}, named)


def test_handles_turn_order_nulls_duplicates_and_loss_mask(spark):
    rows = [
        (1, None, "assistant", "😀</s>"),
        (1, 2, None, None),
        *[(1, 1, "user", "hi")] * 2,
        (1, 1, "tool", "x"),
    ]
    results = collect_by_id(
        format_conversations(
            add_conflicting_columns(
                make_turns_df(spark, [*rows, (None, 0, "user", "")])
            )
        ),
        "conv_id",
    )
    expected = "<s>[ROLE]tool[TEXT]x[/TEXT][INST]hi[/INST][INST]hi[/INST][ROLE][TEXT][/TEXT][REPLY]😀&#60;/s></s>"
    assert {conv_id: row["formatted"] for conv_id, row in results.items()} == {
        1: expected,
        None: "<s>[INST][/INST]",
    }
    assert [
        expected[span["start"] : span["end"]] for span in results[1]["loss_spans"]
    ] == ["😀&#60;/s>"]


def test_long_conversation_is_split_across_partitions(spark, small_partitions):
    turns = [(("user", "assistant")[i % 2], f"[INST] {i}") for i in range(25_000)]
    turns[3] = ("assistant", "long " * 500_000)
    turns_df = make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    formatted_df = format_conversations(
        turns_df, section_turns=500, max_part_chars=9999
    )
    assert (
        formatted_df.count() > 50
        and formatted_df.filter("length(formatted) > 10002").count() == 1
    )

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    )
    expected = [(1, len(turns), turns_digest, len(assistant_text), loss_digest)]
    assert formatted_df.select(spark_partition_id()).distinct().count() > 4
    assert_rows_equal(
        audit_conversations(formatted_df.repartition(5)).drop("formatted_chars"),
        expected,
    )


def test_whole_and_split_conversations_have_same_digests(spark):
    sizes = {1: (2, 1), 2: (3, 50), 3: (12, 1), None: (1, 200)}
    rows = [
        (conv_id, turn, "assistant", "x" * num_chars)
        for conv_id, (num_turns, num_chars) in sizes.items()
        for turn in range(num_turns)
    ]
    whole_df = format_conversations(make_turns_df(spark, rows))
    split_df = format_conversations(
        make_turns_df(spark, rows), section_turns=4, max_part_chars=100
    )
    assert_rows_equal(
        whole_df.select("conv_id", "is_whole"), [(conv_id, True) for conv_id in sizes]
    )
    expected_part_counts = [(1, True, 1), (2, False, 3), (3, False, 3), (None, True, 1)]
    assert_rows_equal(
        split_df.groupBy("conv_id", "is_whole").count(), expected_part_counts
    )
    expected = collect_sorted_rows(
        audit_conversations(whole_df).drop("formatted_chars")
    )
    assert_rows_equal(audit_conversations(split_df).drop("formatted_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        audit_conversations(format_conversations(make_turns_df(spark, []))), []
    )
