"""Dictionary-encode string ids as integers while a model is computed.

Pairing and scoring copy each id many times, and a title can be thousands of bytes long. The
encoding preserves sort order, so ties break the same way for codes and ids.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.matrix import CELL_KEY_COLUMNS
from corater.operators.numbering import add_global_row_number
from corater.operators.sizing import fits_broadcast
from corater.operators.skew import Stripes, compute_lookup_salts, salted_join
from corater.workspace import pin


def has_text_ids(ratings: DataFrame) -> bool:
    """Return whether both the user and item id columns are strings."""
    return all(
        dtype == "string" for _, dtype in ratings.select(*CELL_KEY_COLUMNS).dtypes
    )


@dataclass(frozen=True)
class IdCodes:
    """An id-to-code mapping shared by users and items. Non-string ids pass through unchanged."""

    book: DataFrame | None = None

    @classmethod
    def of(cls, ratings: DataFrame) -> "IdCodes":
        """Assign codes to all users and items in ``ratings``, consecutively to keep them small."""
        if not has_text_ids(ratings):
            return cls()
        ids = ratings.select(
            F.explode(F.array(*CELL_KEY_COLUMNS)).alias("text")
        ).distinct()
        mapping, _ = add_global_row_number(ids, ["text"], "code")
        return cls(pin(mapping))

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with codes, dropping rows with unmapped ids.

        Columns are encoded in reverse order, so a user-item pair's long title is shuffled only once.
        """
        return self._translate(df, columns[::-1], "text", "code")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in ``columns`` with the original ids."""
        return self._translate(df, columns, "code", "text")

    def decode_owners(self, ranked_df: DataFrame, column: str) -> DataFrame:
        """Decode the key ``column`` of short lists, without reshuffling rows just ranked by it."""
        if self.book is None or fits_broadcast(self.book):
            return self.decode(ranked_df, column)
        mapping = self.book.select(
            F.col("code").alias(column), F.col("text").alias("_new")
        )
        joined = salted_join(ranked_df, mapping, [column], stripes=Stripes.none())
        return joined.withColumn(column, F.col("_new")).select(*ranked_df.columns)

    def _translate(
        self, df: DataFrame, columns: Sequence[str], from_col: str, to_col: str
    ) -> DataFrame:
        if self.book is None:
            return df
        salts = {}
        if not fits_broadcast(self.book):
            df = pin(df)
            salts = {name: compute_lookup_salts(df, [name]) for name in columns}
        for name in columns:
            mapping = self.book.select(
                F.col(from_col).alias(name), F.col(to_col).alias("_new")
            )
            if salts:
                joined = salted_join(df, mapping, [name], stripes=salts[name])
            else:
                joined = df.join(F.broadcast(mapping), name)
            df = joined.withColumn(name, F.col("_new")).select(*df.columns)
        return df
