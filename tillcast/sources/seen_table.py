"""Track the integers seen per key, for exact incremental distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillcast.operators.execution import materialize
from tillcast.operators.number_sets import (
    SET_COLUMNS,
    word_to_set,
    explode_words,
    prune_to_matching_pages,
    singleton_set,
    union_sets,
)
from tillcast.sources.keyed_table import _VERSION, KeyedTable


class SeenTable(KeyedTable):
    """Sets of whole numbers, stored as the rows of :mod:`tillcast.operators.number_sets`.

    A change stores only the bits that it is the first to set. It scans the stored words, but
    shuffles only those on the pages that it has numbers in.
    """

    def __init__(
        self, spark: SparkSession, path: str, group_keys: Sequence[str], **options
    ):
        super().__init__(spark, path, [*group_keys, "page"], **options)
        self.owners = list(group_keys)

    def add(
        self, values_df: DataFrame, change_id: str, sets_df: DataFrame | None = None
    ) -> DataFrame:
        """Add each non-null ``value`` and return the count of new values per group as ``n_new``.

        ``sets_df`` holds additional values already encoded as sets. Both inputs are read several
        times. Replaying the latest change after a restart returns the same counts.
        """
        if not self.has(change_id):
            incoming_df = values_df.dropna(subset="value").select(
                *self.owners, *singleton_set(col("value"))
            )
            if sets_df is not None:
                incoming_df = incoming_df.unionByName(sets_df, allowMissingColumns=True)
            self.upsert(self._unseen(incoming_df), change_id)
        n_new = F.sum("n_new" if self._has_a_row_per_word() else "size").alias("n_new")
        return self._written_by(change_id).groupBy(self.owners).agg(n_new)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return one row per group and 64-bit ``word``, with its bitmask in ``bits``."""
        return super().read(matching).select(*self.owners, explode_words())

    def _unseen(self, incoming_df: DataFrame) -> DataFrame:
        if not self.exists():
            return union_sets(incoming_df, self.owners)
        if self._has_a_row_per_word():
            words_df = self._scan(self._known.live).select(*self.owners, *word_to_set())
            self.replace(union_sets(words_df, self.owners), "words packed")
        stored_df = self._scan(self._known.live).select(*self.owners, *SET_COLUMNS)
        return union_sets(
            incoming_df,
            self.owners,
            materialize(prune_to_matching_pages(stored_df, incoming_df)),
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge committed rows, keeping uncommitted rows separate so they can be counted."""
        version = lit(self._known.version)
        is_committed = col(_VERSION) <= version
        merged_df = union_sets(rows.filter(is_committed), self.owners)
        return merged_df.withColumn(_VERSION, version).unionByName(
            rows.filter(~is_committed)
        )

    def _has_a_row_per_word(self) -> bool:
        """Return whether the table uses the legacy layout, which the next change migrates."""
        return any(field["name"] == "word" for field in self._known.schema["fields"])
