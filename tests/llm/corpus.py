"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.sources.literals import literal_table

# Column names that operators use internally and must not confuse with input columns.
CONFLICTING_COLUMNS = (
    "anchors bits count digest end features fingerprint first key kind length n node offset "
    "rank row salt score segment sequence_id shard spans start term text_hash"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!!",
    "ÀÉ İSTANBUL straße ΟΔΟΣ. 日本語 🙂 é \x00\x1f\x85 end",
]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def redact_unique(passage: str, texts: Iterable[str | None]) -> str:
    """Given a passage from one of ``texts``, redact the words that occur nowhere else in them."""
    corpus_counts = Counter(
        word for text in texts for word in (text or "").lower().split(" ")
    )
    words = passage.split()
    return " ".join(
        w if corpus_counts[w] > words.count(w) else "[REDACTED]" for w in words
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` not already present."""
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit("other")))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a two-partition DataFrame with ID, text, ``extra_ddl`` and conflicting columns."""
    return with_conflicting_columns(
        literal_table(spark, rows, f"doc_id long, text string{extra_ddl}").coalesce(2)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
