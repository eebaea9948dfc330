"""Builders for test documents. All words, texts and sources are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for temporary and output columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row key size Shard slot range score hits found kept spans fingerprint measures length offset "
    "start words stretches toxic trusted claim _rank a.b c`d"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
_VOCABULARY = ["".join(word) for word in itertools.product(_SYLLABLES, repeat=3)]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(3, len(_VOCABULARY) + 3))
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words drawn from a Zipf distribution."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(map(str.__add__, sentences, itertools.cycle("  \n"))).rstrip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents table from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    records = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows_with_source
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, ties, duplicates, extreme IDs, Unicode and long text."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "web"),
        (4, "One", "books"),
        (5, "two WORDS", "books"),
        (6, "Two words", None),
        (
            7,
            "ÉCOLE Straße İstanbul 漢字\u00a0ΟΔΟΣ 😀 \x00 e\u0301 \u0301x\x1cy",
            "Émile",
        ),
        (
            8,
            "école Straße İstanbul 漢字\u00a0ΟΔΟΣ 😀 \x00 e\u0301 \u0301x\x1cy",
            "Émile",
        ),
        (9, generate_text(9, 40), "web"),
        (9, generate_text(9, 40), "web"),
        (10, generate_text(10, 50), "web"),
        (10, generate_text(11, 60), "books"),
        (None, generate_text(12, 70), "web"),
        (None, generate_text(9, 40), "web"),
        (-(2**63), generate_text(13, 30), "books"),
        (2**63 - 1, generate_text(13, 30), "books"),
        (11, generate_text(14, 70_000), "web"),
        (12, "x" * 20_000, "web"),
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            path = f"{data_dir}/{name}.parquet"
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(sql).to_arrow_table()


def held_out_positive_rates(
    scores: DataFrame, data_dir: str, label_column: str
) -> dict[int, float]:
    """Return the fraction of held-out documents predicted positive for each label value."""
    labels = scores.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = scores.filter("held_out").join(labels, "doc_id")
    return dict(held_out_df.groupBy(label_column).avg("predicted").collect())
