"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, struct, xxhash64

from barmill.operators.rows import top_n_per_group
from barmill.runtime import materialize

RANK_SCHEMA = "struct<lacks_id: boolean, number: long, text_hash: long>"

KeepPolicy = Literal["smallest", "largest"]


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column, cast from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def pack_row(docs: DataFrame, *excluded_columns: str) -> Column:
    """Pack the columns of ``docs``, except ``excluded_columns``, into a struct named ``row``.

    This avoids name collisions with an operator's intermediate columns. Select ``row.*`` to unpack.
    """
    escaped_names = [
        name.replace("`", "``")
        for name in docs.columns
        if name.lower() not in excluded_columns
    ]
    return struct(*[f"`{name}`" for name in escaped_names]).alias("row")


def deduplicate_by_key(keyed_df: DataFrame, *key_columns: str) -> DataFrame:
    """Deterministically keep one packed row per key. Rows with equal keys must have equal text."""
    tiebreaker = col("row").withField("text", lit("")).cast("string")
    return top_n_per_group(keyed_df, key_columns, [tiebreaker])


def id_sort_key(id_column: Column, keep: KeepPolicy) -> Column:
    """Return a sort key that is lowest for the id to ``keep``. The mapping is its own inverse."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return bitwise_not(id_column) if keep == "largest" else id_column


def row_rank(keep: KeepPolicy = "smallest") -> Column:
    """Return a ``rank`` struct that identifies a row and is lowest for the row a group keeps.

    Null ids sort last. The text hash breaks ties between rows with duplicate or null ids.
    """
    rank = struct(
        doc_id().isNull(), id_sort_key(doc_id(), keep), xxhash64(text_or_empty())
    )
    # Match the exact type of a materialized rank so that joining on it does not reshuffle the texts.
    return rank.cast(RANK_SCHEMA).alias("rank")


def select_rows_by_rank(
    docs: DataFrame, selected_ranks: DataFrame, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return one full row of ``docs`` for each :func:`row_rank` in ``selected_ranks``.

    Rows with the same id and text are deduplicated before the shuffle to avoid hot keys.
    """
    ranked_docs = deduplicate_by_key(
        docs.select(row_rank(keep), pack_row(docs)), "rank"
    )
    return ranked_docs.join(
        materialize(selected_ranks.select("rank"), "winners"), "rank"
    ).select("row.*")
