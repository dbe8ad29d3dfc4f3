"""Formatting chosen and rejected conversations for training. Only built-in functions run.

The turns that both conversations begin with are rendered once, as the prompt. What follows in each
is its completion, with a mask of the characters that the model is trained on.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_sort,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    replace,
    sha2,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillcast.llm.arrays import cumulative_sums
from tillcast.llm.corpus import text_or_empty
from tillcast.llm.groups import salted_left_join
from tillcast.operators.execution import materialize
from tillcast.operators.lookup import lookup

UNKNOWN_ROLE = "unknown"
PAGE_TURNS = 1024

_SIDES = ("chosen", "rejected")
_TURN_COLUMNS = ("preferred", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, the role, a line break, the text, ``end`` and a line break."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def body(self, turn: Column) -> Column:
        return concat(self._defused(turn["text"]), lit(self.end))

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, self._whole), "")

    def mask(self, turns: Column) -> Column:
        """Where the bodies of the trained role's turns lie in the rendering, in code points."""

        def span(turn: Column, turn_end: Column) -> Column:
            start = turn_end - 1 - char_length(self.body(turn))
            body = struct(start.alias("start"), (turn_end - 1).alias("end"))
            return when(turn["role"] == self.trained_role, body)

        lengths = transform(turns, lambda turn: char_length(self._whole(turn)))
        return array_compact(zip_with(turns, cumulative_sums(lengths), span))

    def _whole(self, turn: Column) -> Column:
        header = lit(self.start), self._defused(turn["role"]), lit("\n")
        return concat(*header, self.body(turn), lit("\n"))

    def _defused(self, text: Column) -> Column:
        """A space inside any marker keeps a text from opening or closing a turn."""
        return reduce(
            lambda safe, marker: replace(
                safe, lit(marker), lit(f"{marker[0]} {marker[1:]}")
            ),
            (self.start, self.end),
            text,
        )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each ``pair_id``'s ``chosen`` and ``rejected`` arrays of ``(role, text)``.

    Returns ``pair_id``, ``n_prompt_turns``, ``prompt``, both completions, ``chosen_mask`` and
    ``rejected_mask`` as spans ``(start, end)`` of their completion, and ``trainable``. The prompt
    followed by a completion is that whole conversation, however long. A pair is trainable if both
    completions have a turn of the trained role; equal conversations have empty completions. A null
    text, turn or conversation counts as empty, and a null role as ``unknown``. Each row is treated
    by itself, and no rows give no rows.
    """
    return _render(_with_common_prefix(pairs, "pair_id"), template, "pair_id")


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = PAGE_TURNS,
) -> DataFrame:
    """The same from rows of ``pair_id, preferred, turn, role, text``, with a ``page`` for each row.

    ``turn`` is the position in the conversation. A pair of up to ``page_turns`` turns is a single
    row, page 0. A longer one has a row per page, whose prompts and completions join up to the
    whole, so that no task holds all of it. A turn without a number goes last on page 0, and ties
    are ordered by role and text. A repeated row counts once, a turn whose ``preferred`` is null
    belongs to both sides, and null is an id like any other.
    """
    page = expr(f"greatest(turn, 0) div {page_turns} AS page")
    paged = turns.select(struct("pair_id").alias("pair"), page, *_TURN_COLUMNS)
    pages = _assemble_pages(paged)
    forked = salted_left_join(
        pages.filter("page > 0"), _find_divergence_pages(paged), "pair", ["page"]
    )
    later = forked.withColumn(
        "n_prompt_turns", expr("if(page > fork, 0, n_prompt_turns)")
    )
    whole = pages.filter("page = 0").unionByName(later.drop("fork"))
    return _render(whole, template, "pair.pair_id", "page")


def _find_divergence_pages(paged: DataFrame) -> DataFrame:
    """For each pair with later pages, the first page on which the digests of its sides differ."""
    long_pairs = materialize(paged.filter("page > 0").select("pair").distinct())
    digests = paged.withColumn("text", sha2(text_or_empty(), 256))
    pages = _assemble_pages(lookup(digests, long_pairs, "pair"))
    differing = pages.filter("n_prompt_turns < greatest(size(chosen), size(rejected))")
    return differing.groupBy("pair").agg(F.min("page").alias("fork"))


def _assemble_pages(paged: DataFrame) -> DataFrame:
    turn = struct(col("turn").isNull().alias("last"), "turn", "role", "text").alias(
        "turn"
    )
    gathered = array_sort(collect_set(struct(turn, "preferred"))).alias("turns")

    def side(preferred: bool) -> Column:
        own = F.filter("turns", lambda one: ~one["preferred"].eqNullSafe(not preferred))
        return array_distinct(own["turn"]).alias("chosen" if preferred else "rejected")

    pages = (
        paged.groupBy("pair", "page").agg(gathered).select("*", side(True), side(False))
    )
    return _with_common_prefix(pages, "pair", "page")


def _with_common_prefix(pairs: DataFrame, *keys: str) -> DataFrame:
    """Both sides without nulls, and in ``n_prompt_turns`` how many turns they begin with alike."""

    def filled(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(UNKNOWN_ROLE))
        return struct(role.alias("role"), coalesce(turn["text"], lit("")).alias("text"))

    sides = [coalesce(transform(side, filled), array()).alias(side) for side in _SIDES]
    agreeing = zip_with(*_SIDES, lambda one, other: one.eqNullSafe(other))
    n_common = (array_position(array_append(agreeing, False), False) - 1).cast("int")
    return pairs.select(*keys, *sides).withColumn("n_prompt_turns", n_common)


def _render(pairs: DataFrame, template: ChatTemplate, *keys: str) -> DataFrame:
    n_common = col("n_prompt_turns")
    rests = {side: F.slice(side, n_common + 1, size(side)) for side in _SIDES}
    rendered = pairs.select(
        *keys,
        n_common,
        template.render(F.slice("chosen", 1, n_common)).alias("prompt"),
        *[template.render(turns).alias(side) for side, turns in rests.items()],
        *[template.mask(turns).alias(f"{side}_mask") for side, turns in rests.items()],
    )
    both_masked = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return rendered.withColumn("trainable", both_masked)
