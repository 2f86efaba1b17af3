"""Format conversations for training as one string per branch, with a loss mask."""

import re
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.reply_trees import select_best_branches

PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat format: ``begin``, then for each turn ``role_mark`` role ``text_mark`` text ``end``.

    These four and the ``reserved`` strings are control tokens. Inside a role or text, they are
    escaped with a backslash after the first character, as in ``<\/s>``. Already escaped tokens get
    an extra backslash, so escaping is reversible. All other text is unchanged.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for token, other in product(self.controls, repeat=2):
            suffixes = [token[start:] for start in range(1, len(token))]
            if (
                not suffixes
                or "\\" in token
                or any(other[: len(s)] == s[: len(other)] for s in suffixes)
            ):
                raise ValueError(
                    "control strings need two characters, no backslash and no overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.role_mark, self.text_mark, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        # A substring check is much cheaper than the regex, and most texts need no escaping.
        suffix_checks = [text.contains(token[1:]) for token in self.controls]
        escaped = regexp_replace(text, self._openers(), r"$1\\")
        return when(reduce(or_, suffix_checks), escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = regexp_replace(text, self._openers() + r"\\", "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            text = substring_index(
                substring_index(turn, self.text_mark, -1), self.end, 1
            )
            role = substring_index(turn, self.text_mark, 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = split(formatted, re.escape(self.role_mark))
        return transform(F.filter(parts, lambda _, index: index > 0), parse_turn)

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span.

        Spark locates a code point by scanning from the start of the string, so the conversation is
        split into pages once and each span is read only from the pages it overlaps.
        """

        def extract_span(pages: Column, span: Column) -> Column:
            first_page = floor(span["start"] / PAGE_CHARS)
            offset = span["start"] % PAGE_CHARS
            num_pages = ceil((offset + span["length"]) / PAGE_CHARS)
            page_text = array_join(
                F.slice(pages, (first_page + 1).cast("int"), num_pages.cast("int")), ""
            )
            return self.unescape(substring(page_text, offset + 1, span["length"]))

        paged = array(regexp_extract_all(formatted, lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0))
        return transform(
            paged, lambda pages: transform(loss_spans, partial(extract_span, pages))
        )[0]

    def _openers(self) -> str:
        """Build a regex matching the first character of a control token at any escape depth."""
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_branches: int | None = 1,
) -> DataFrame:
    """Format each branch from :func:`~tallyhouse.llm.reply_trees.select_best_branches` as one row.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``. The spans
    give the zero-based ``start`` and the ``length``, in code points, of each text whose role is in
    ``learned_roles``. Null roles and texts are treated as empty strings.
    """
    role, text = (template.escape(coalesce(name, lit(""))) for name in ("role", "text"))
    header = concat(lit(template.role_mark), role, lit(template.text_mark))
    turns = select_best_branches(messages, max_branches).withColumns(
        {"head": header, "body": text}
    )

    branch_keys = ["conv_id", "branch"]
    running_window = (
        Window.partitionBy(*branch_keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tail_length = length("body") + len(template.end)
    start = (
        len(template.begin)
        + F.sum(length("head") + tail_length).over(running_window)
        - tail_length
    )
    span = struct(start.cast("int").alias("start"), length("body").alias("length"))
    formatted_turn = struct(
        "turn",
        concat("head", "body", lit(template.end)).alias("text"),
        when(col("role").isin(*template.learned_roles), span).alias("span"),
    )
    formatted = concat(lit(template.begin), array_join("pieces.text", ""))
    return (
        turns.select(*branch_keys, "branch_score", formatted_turn.alias("piece"))
        .groupBy(*branch_keys, "branch_score")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .withColumns(
            {"formatted": formatted, "loss_spans": array_compact("pieces.span")}
        )
        .drop("pieces")
    )


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and hash their contents to audit an export.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline.
    ``loss_sha256`` covers the text of all loss spans, concatenated without a separator.
    """
    turns = template.read_turns(col("formatted"))
    loss_text = array_join(
        template.read_masked(col("formatted"), col("loss_spans")), ""
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return formatted.withColumns({"turns": turns, "learned": loss_text}).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
