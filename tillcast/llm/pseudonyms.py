"""Replacing personal data by pseudonyms of the same format. Only built-in functions run.

A pseudonym is a keyed permutation of the value, so equal values stay linked across documents and
runs, different values stay different, and no table of values is built or shuffled. Whoever has the
key can undo it. A digest of the key, as good as the key itself, is part of the query plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillcast.llm.arrays import interleave, let, cumulative_sums
from tillcast.llm.corpus import text_or_empty
from tillcast.llm.feistel import FeistelCipher
from tillcast.llm.personal_formats import PiiFormat, standard_formats


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] | None = None
) -> DataFrame:
    """For every row: ``doc_id``, the new ``text``, ``n_replaced``, and the ``pseudonyms``.

    Each of those has its ``kind``, its ``value`` and its ``start`` in code points. Whole texts are
    searched, and keep their length. What only looks like a card number, account or date but fails
    its validation stays as it is, and so does a null or empty text. Of overlapping matches the
    leftmost counts. Each row is treated by itself, whatever its id, and no rows give no rows.
    """
    return _rewrite_pii(documents, FeistelCipher(key), formats or standard_formats())


def restore(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] | None = None
) -> DataFrame:
    """Undo ``pseudonymize`` with the same key and formats: ``doc_id`` and the original ``text``."""
    restored = _rewrite_pii(
        documents, FeistelCipher(key, inverse=True), formats or standard_formats()
    )
    return restored.select("doc_id", "text")


def _rewrite_pii(
    documents: DataFrame, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty")
    either = "|".join(one.pattern for one in formats)
    # A value is not part of a longer word or number, but a time may follow a date.
    pattern = rf"(?<![A-Za-z\d])(?:{either})(?=T\d\d:|(?![A-Za-z\d]))"

    def replacement(value: Column) -> Column:
        return coalesce(*[_build_pseudonym(one, cipher, value) for one in formats])

    matches = regexp_extract_all(text_or_empty(), lit(pattern), 0)
    between = when(size("found") > 0, split("text", pattern)).otherwise(array())
    cut = documents.select("doc_id", "text", matches.alias("found")).withColumns(
        {"new": transform("found", replacement), "gaps": between}
    )

    def located(new: Column, end: Column) -> Column:
        return new.withField("start", end - char_length(new["value"]))

    steps = zip_with(
        "gaps", "found", lambda gap, old: char_length(gap) + char_length(old)
    )
    values = zip_with("found", "new", lambda old, new: coalesce(new["value"], old))
    n_replaced = size(array_compact("new")).cast("long")
    rewritten = when(n_replaced > 0, interleave(col("gaps"), values))
    return cut.select(
        "doc_id",
        rewritten.otherwise(col("text")).alias("text"),
        n_replaced.alias("n_replaced"),
        array_compact(zip_with("new", cumulative_sums(steps), located)).alias(
            "pseudonyms"
        ),
    )


def _build_pseudonym(one: PiiFormat, cipher: FeistelCipher, value: Column) -> Column:
    """The ``kind`` and the new ``value``, or null unless the value is valid in this format."""

    def labelled(new: Column) -> Column:
        return when(
            new.isNotNull(), struct(lit(one.kind).alias("kind"), new.alias("value"))
        )

    return when(
        value.rlike(f"^(?:{one.pattern})$"), let(one.rewrite(cipher, value), labelled)
    )
