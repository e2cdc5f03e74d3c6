"""Tests for the size of the Arrow batches that tasks process."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lapsewise.llm.arrays import MB, bounded_batches
from lapsewise.llm.tables import select_texts


def rebatch_texts(batches, max_bytes):
    input_batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    return [
        batch["text"].to_pylist() for batch in bounded_batches(input_batches, max_bytes)
    ]


def test_merges_small_batches():
    assert list(map(len, rebatch_texts([["x" * 100]] * 7, 350))) == [3, 3, 1]


@given(
    st.lists(st.lists(st.text("ab", max_size=30), max_size=9), max_size=9),
    st.integers(1, 200),
)
def test_batches_preserve_order_and_exceed_limit_only_by_last_row(batches, max_bytes):
    rebatched = rebatch_texts(batches, max_bytes)
    assert sum(rebatched, []) == sum(batches, [])
    assert all(texts and len("".join(texts[:-1])) <= max_bytes for texts in rebatched)


def test_select_texts_uses_small_batches_unless_overridden_by_session_config(
    spark, configure
):
    def get_max_batch_rows():
        df = spark.range(0, 80, 1, 1).selectExpr(
            "id AS doc_id", f"repeat('x', {MB // 10}) text"
        )
        counts_df = select_texts(df).mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return max(row.n for row in counts_df.collect())

    assert get_max_batch_rows() <= 11
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    assert get_max_batch_rows() == 80
