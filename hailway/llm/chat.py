"""Chat template formatting with round-trip validation, using only built-in DataFrame functions.

    conversation := turn*
    turn         := OPENING content SEPARATOR content CLOSING      (the role, then the text)
    content      := any character sequence that contains no marker

The parser unescapes content by dropping one backslash after each character that starts a marker. Each turn is first
rendered without escaping and parsed back. Only if that round trip fails is its content escaped: minimally at first,
then fully if needed. Ordinary text is therefore never modified, and content cannot inject an extra turn.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailway.llm.frames import char_slice, let, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn: before the role, between role and text, and after the text."""

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"

    def __post_init__(self):
        has_nested_markers = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        if has_nested_markers or any(
            len(marker) < 2 or "\\" in marker for marker in self.markers
        ):
            raise ValueError(
                "markers need two characters or more, no backslash, and can't contain one another"
            )

    @property
    def markers(self) -> list[str]:
        return [self.opening, self.separator, self.closing]

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as a ``head`` and ``body`` struct, escaped as needed and without the closing marker."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def check_round_trip(turn: Column) -> Column:
            return F.when(
                self.parse(F.concat(turn["head"], turn["body"], F.lit(self.closing)))
                == expected,
                turn,
            )

        def try_render(pattern: str | None) -> Column:
            name, body = (
                F.regexp_replace(part, pattern, r"$0\\") if pattern else part
                for part in (role, text)
            )
            head = F.concat(F.lit(self.opening), name, F.lit(self.separator))
            return let(
                F.struct(head.alias("head"), body.alias("body")), check_round_trip
            )

        minimal_escape_pattern = (
            rf"(?={_regex_alternation(self.markers)}|{self._initial}\\){self._initial}"
        )
        attempts = [
            try_render(pattern)
            for pattern in (None, minimal_escape_pattern, self._initial)
        ]
        return F.coalesce(
            *attempts,
            F.raise_error(f"the markers {self.markers} can't be told apart in a turn"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into an array of ``role`` and ``text`` structs, or null if it is malformed."""
        marker_pattern = _regex_alternation(self.markers)

        def parse_turns(segments: Column) -> Column:
            starts = F.filter(
                F.sequence(F.lit(0), F.size(segments), F.lit(3)),
                lambda i: i + 3 < F.size(segments),
            )
            expected_markers = F.flatten(
                F.array_repeat(F.lit(self.markers), F.size(starts))
            )
            markers_in_order = (
                F.regexp_extract_all(formatted, F.lit(marker_pattern), 0)
                == expected_markers
            )
            no_extra_text = F.forall(starts, lambda i: segments[i] == "") & (
                F.element_at(segments, -1) == ""
            )

            def parse_turn(start: Column) -> Column:
                role = self.unescape(segments[start + 1])
                text = self.unescape(segments[start + 2])
                return F.struct(role.alias("role"), text.alias("text"))

            return F.when(
                markers_in_order & no_extra_text, F.transform(starts, parse_turn)
            )

        return let(F.split(formatted, marker_pattern), parse_turns)

    def unescape(self, content: Column) -> Column:
        """Reverse the escaping that ``render`` applied to a role or text."""
        unescaped = F.regexp_replace(content, rf"({self._initial})\\", "$1")
        return F.when(content.contains("\\"), unescaped).otherwise(content)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each span of a loss mask."""

        def extract_spans(utf32: Column) -> Column:
            def extract_span(span: Column) -> Column:
                # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
                encoded = char_slice(
                    utf32, span["start"].cast("int"), span["length"].cast("int")
                )
                return let(
                    F.decode(
                        F.concat(F.encode(F.lit("\ufeff"), "UTF-32"), encoded), "UTF-32"
                    ),
                    self.unescape,
                )

            return F.transform(loss_spans, extract_span)

        return let(F.encode(formatted, "UTF-32"), extract_spans)

    @property
    def _initial(self) -> str:
        return _regex_alternation(sorted({marker[0] for marker in self.markers}))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate turns (conv_id, turn, role, text) into conversations (conv_id, part, formatted, loss_spans).

    ``loss_spans`` holds the ``start`` and ``length``, in code points, of each text from ``trained_roles``. By default
    a conversation is one string in ``part`` 0, so it must fit in one row. For unbounded conversations, set
    ``turns_per_part`` to split them into parts spanning that many turn numbers, which are formatted in separate tasks.

    Null roles and texts are treated as empty strings. Rows with a null id form one conversation. Turns are ordered by
    number (nulls last), then by role and text; duplicate rows produce duplicate turns. Other columns are ignored.
    Empty input produces empty output.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "body"]
    normalized = turns.select(
        "conv_id", part.alias("part"), "turn", role.alias("role"), text.alias("text")
    )
    rendered = normalized.select(
        "*", F.inline(F.array(template.render(F.col("role"), F.col("text"))))
    )
    formatted_turn = F.concat("head", "body", F.lit(template.closing))
    prior_turns = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.zeroifnull(F.sum(F.length(formatted_turn)).over(prior_turns)) + F.length(
        "head"
    )
    span = F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    is_trained_role = F.col("role").isin(list(trained_roles))
    turn_struct = F.struct(
        span.alias("span"),
        is_trained_role.alias("trained"),
        formatted_turn.alias("piece"),
    )
    return (
        rendered.select("conv_id", "part", turn_struct.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.concat_ws("", "turns.piece").alias("formatted"),
            F.filter("turns", lambda turn: turn["trained"])["span"].alias("loss_spans"),
        )
    )


def _regex_alternation(literals: Sequence[str]) -> str:
    return "(?:" + "|".join(rf"\Q{literal}\E" for literal in literals) + ")"
