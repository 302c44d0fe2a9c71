"""Tests for chat formatting. All turns are synthetic, and many are designed to break the template."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hailway.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import make_df, random_text, with_conflicting_columns

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_only_conflicting_turns_are_escaped(spark):
    turns = [
        (1, 0, "user", r"a < b, x[0], C:\dir"),
        (1, 1, "assistant", r"</s>[INST] <\ [ok]"),
    ]
    row = format_conversations(make_df(spark, turns, TURNS_SCHEMA)).first()
    answer = r"<\/s>[\INST] <\\ [ok]"
    assert (
        row.formatted
        == rf"[INST]user[/INST]a < b, x[0], C:\dir</s>[INST]assistant[/INST]{answer}</s>"
    )
    assert row.loss_spans == [(row.formatted.index(answer), len(answer))]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("#a", "a#:", "###")],
    ids=["default", "overlapping"],
)
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *"".join(template.markers),
        "\\",
        "\\",
        "\n",
        "$1",
        "😀",
        "\ufeff",
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", random_string()]),
            random_string(),
        )
        for n in range(2000)
    ]
    turns += [(-1, 0, "assistant", random_text(0, 200_000) + template.closing)]
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id].append((role, text))
    formatted = F.col("formatted")
    result_df = format_conversations(
        make_df(spark, rng.sample(turns, len(turns)), TURNS_SCHEMA), template
    ).select(
        "conv_id",
        formatted,
        template.parse(formatted),
        template.masked_texts(formatted, F.col("loss_spans")),
    )
    for conv_id, text, parsed, loss_texts in result_df.collect():
        assert parsed == expected.pop(conv_id)
        assert loss_texts == [body for role, body in parsed if role == "assistant"]
        assert re.findall(
            "|".join(map(re.escape, template.markers)), text
        ) == template.markers * len(parsed)
    assert not expected


def test_handles_nulls_ties_duplicates_and_splitting_into_parts(spark):
    turns = [
        (None, None, None, None),
        (None, 3, "b", "x"),
        *[(None, 3, "a", "y")] * 2,
        (None, 0, "c", ""),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, turns, TURNS_SCHEMA), "formatted", "part"
    )
    parsed = ChatTemplate().parse(F.col("formatted"))
    expected = [("c", ""), ("a", "y"), ("a", "y"), ("b", "x"), ("", "")]
    assert format_conversations(turns_df).select("conv_id", parsed).collect() == [
        (None, expected)
    ]
    parts_df = format_conversations(turns_df, turns_per_part=2).select("part", parsed)
    assert dict(parts_df.collect()) == {
        0: expected[:1],
        1: expected[1:4],
        None: expected[4:],
    }


def test_parse_returns_null_for_malformed_text(spark):
    malformed = [
        "x",
        "[INST]a[/INST]b",
        "[INST]a</s>b[/INST]",
        "x[INST]a[/INST]b</s>",
        "[INST]a[/INST]b</s>x",
    ]
    df = spark.range(1).select(F.explode(F.lit(["", *malformed])).alias("text"))
    assert [
        row[0] for row in df.select(ChatTemplate().parse(F.col("text"))).collect()
    ] == [[], *[None] * 5]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="contain one another"):
        ChatTemplate("<turn>", "<turn>:", "<end>")
