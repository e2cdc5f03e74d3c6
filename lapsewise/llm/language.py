"""Language identification using byte-level prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one (escape method C, with
exclusion). The counts are frozen after training, so a text's code length is a simple sum over its
bytes. The predicted language is the one with the shortest code length.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    percentile,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from lapsewise.errors import InputError
from lapsewise.llm.arrays import (
    MB,
    bounded_batches,
    find_sorted,
    sizes_to_offsets,
    to_utf8_bytes,
)
from lapsewise.llm.tables import (
    filter_by_id,
    materialize,
    materialize_with_metrics,
    select_texts,
)
from lapsewise.operators.columns import require_columns

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_TRAINING_BYTES = 16 * MB
BATCH_BYTES = 7 * MB
BLOCK_BYTES = 2 * MB
COST_MARGIN = 1.75
CHANCE_BITS = 8.0

_STEPS_PER_DOUBLING = 16
# This byte never occurs in UTF-8, so it serves as the context for the first bytes of a text.
_START_BYTE = 0xFF
_PADDING = bytes([_START_BYTE]) * 7


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _byte_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, block)`` pairs of n-grams, each ``order + 1`` bytes packed into an integer.

    Every text is followed by padding, whose n-grams end in the start byte.
    """
    data = _PADDING.join([b"", *texts, b""])
    byte_windows = np.ndarray(len(data) - len(_PADDING), ">i8", data, strides=(1,))
    for offset in range(0, len(byte_windows), BLOCK_BYTES):
        yield offset, byte_windows[offset : offset + BLOCK_BYTES] & _low_bytes_mask(
            order + 1
        )


def training_sample(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole documents in order of their id hash, returning ``lang`` and ``text``.

    Each language gets an equal share of ``max_bytes``. Documents are added in hash buckets that
    each grow the sample by about 4%, until that budget is reached. Only the bucket sizes are
    sorted, so no text is shuffled.
    """
    require_columns(labelled, ["lang"], "The document table")
    id_hash = shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 1) + 1.0
    bucket = floor(log2(id_hash) * _STEPS_PER_DOUBLING).alias("step")
    documents = select_texts(labelled, col("lang").cast("string"), bucket)
    documents = documents.where("lang IS NOT NULL AND text != ''")
    buckets = documents.groupBy("lang", "step").agg(
        F.sum(octet_length("text")).alias("size")
    )
    used_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("step")) - col(
        "size"
    )
    buckets, n_languages = materialize_with_metrics(
        buckets.withColumn("used", used_bytes), count_if(col("used") == 0)
    )
    sampled_buckets = buckets.where(col("used") * n_languages < max_bytes)
    return documents.join(sampled_buckets, ["lang", "step"], "left_semi").select(
        "lang", "text"
    )


def count_contexts(
    labelled: DataFrame, order: int = 3, max_training_bytes: int = MAX_TRAINING_BYTES
) -> DataFrame:
    """Train a model on a :func:`training_sample` of the documents that have a ``lang``.

    The model is a regular table that can be persisted: ``lang``, ``depth`` (context length in
    bytes, up to ``order``), ``gram`` (the context and next byte, packed into an integer) and its
    count ``n``. Duplicate rows are each counted. There is no pruning, so the sample size bounds the
    model size.
    """
    _validate_order(order)
    return _count_contexts(training_sample(labelled, max_training_bytes), order)


def _validate_order(order: int) -> None:
    if not 0 <= order <= MAX_ORDER:
        raise InputError(f"order must be between 0 and {MAX_ORDER}")


def _count_contexts(sample: DataFrame, order: int) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            for lang in batch["lang"].unique():
                texts = to_utf8_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for _, block in _byte_ngrams(texts, order):
                    grams, counts = pa.array(block).value_counts().flatten()
                    columns = {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams,
                        "n": counts,
                    }
                    yield pa.record_batch(columns).filter(
                        grams.to_numpy() & 0xFF != _START_BYTE
                    )

    return (
        sample.mapInArrow(count_ngrams, "lang string, gram long, n long")
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy(
            "lang",
            "depth",
            expr("gram & (shiftleft(256L, 8 * depth) - 1)").alias("gram"),
        )
        .agg(F.sum("n").alias("n"))
    )


class _Level(NamedTuple):
    """The nodes at one depth of a context tree. The last three fields align with ``contexts``."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray
    """Total count in the next shorter context of the bytes seen here, excluded after an escape."""


class ContextTree:
    """Frozen PPM context statistics for one language."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("gram")
        depths, all_grams, all_counts = (
            nodes[name].to_numpy() for name in ("depth", "gram", "n")
        )
        self._levels: list[_Level] = []
        for depth in range(depths.max() + 1):
            grams, counts = all_grams[depths == depth], all_counts[depths == depth]
            contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
            weights = np.ones(len(grams))
            if depth:
                parent = self._levels[-1]
                weights = parent.counts[
                    np.searchsorted(parent.grams, grams & _low_bytes_mask(depth))
                ]
            sums = (
                np.bincount(context_idx, values) for values in (counts, None, weights)
            )
            self._levels.append(_Level(grams, counts, contexts, *sums))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(grams))
        excluded = np.zeros(len(grams))
        uncoded = np.ones(len(grams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(uncoded)
            suffixes = grams[rows] & _low_bytes_mask(depth + 1)
            context, has_context = find_sorted(level.contexts, suffixes >> 8)
            rows = rows[has_context]
            context = context[has_context]
            node, seen = find_sorted(level.grams, suffixes[has_context])
            total = level.totals[context] - excluded[rows] + level.escapes[context]
            probability[rows] *= (
                np.where(seen, level.counts[node], level.escapes[context]) / total
            )
            excluded[rows] = level.excluded[context]
            uncoded[rows[seen]] = False
        probability[uncoded] /= 256 - excluded[uncoded]
        return -np.log2(probability)


def _code_lengths(
    trees: Collection[ContextTree], order: int, texts: list[bytes]
) -> np.ndarray:
    """Return the code length in bits of each text (rows) in each language (columns)."""
    starts = sizes_to_offsets([len(text) + len(_PADDING) for text in texts])[:-1]
    bits = np.zeros((len(texts), len(trees)))
    for offset, block in _byte_ngrams(texts, order):
        encoded = pa.array(block).dictionary_encode()
        grams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        first, end = np.searchsorted(starts, [offset + 1, offset + len(block)])
        rows = slice(first - 1, end)
        bounds = np.maximum(starts[rows] - offset, 0)
        for lang_idx, tree in enumerate(trees):
            lengths = np.where(grams & 0xFF == _START_BYTE, 0, tree.code_lengths(grams))
            bits[rows, lang_idx] += np.add.reduceat(lengths.take(codes), bounds)
    return bits


def estimate_baseline_costs(
    labelled: DataFrame, order: int = 3, max_training_bytes: int = MAX_TRAINING_BYTES
) -> dict[str, float]:
    """Estimate each language's 75th percentile of bits per byte on held-out texts.

    The :func:`training_sample` is split into two folds by text hash, so duplicates stay together,
    and each distinct text is scored with the tree trained on the other fold. A language whose texts
    all fall in one fold cannot be evaluated and is omitted. A higher percentile would be sensitive
    to noise in the labelled data.
    """
    _validate_order(order)
    sample = materialize(training_sample(labelled, max_training_bytes))
    sample = sample.withColumn("hash", xxhash64("text"))
    folds = sample.selectExpr("concat(hash & 1, lang) AS lang", "text")
    model_bc = labelled.sparkSession.sparkContext.broadcast(
        _count_contexts(folds, order).toArrow()
    )

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            for fold in batch["other_half"].unique():
                if nodes := model_bc.value.filter(
                    pc.equal(model_bc.value["lang"], fold)
                ):
                    held_out = batch.filter(pc.equal(batch["other_half"], fold))
                    bits = _code_lengths(
                        [ContextTree(nodes)], order, to_utf8_bytes(held_out["text"])
                    )[:, 0]
                    cost = bits / pc.binary_length(held_out["text"]).to_numpy()
                    yield pa.record_batch(
                        {
                            "lang": held_out["lang"],
                            "hash": held_out["hash"],
                            "cost": cost,
                        }
                    )

    return dict(
        sample.withColumn("other_half", expr("concat(~hash & 1, lang)"))
        .mapInArrow(compute_costs, "lang string, hash long, cost double")
        .dropDuplicates(["lang", "hash"])
        .groupBy("lang")
        .agg(percentile("cost", 0.75))
        .collect()
    )


def identify_languages(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each row's language from its full text, using a model from :func:`count_contexts`.

    Returns ``doc_id``, ``lang_pred``, its code length in ``bits``, and ``score``: its posterior
    probability among the languages and a uniform background model of 8 bits per byte, so that an
    unknown script scores near 0. Ties are broken by language name, ascending. Texts without
    letters, and all texts if the model is empty, get ``und`` with score 0 and null bits.
    """
    return _predict_languages(documents, model, {}).drop("is_costly")


def _exceeds_baseline_cost(
    bits: np.ndarray, texts: pa.Array, baselines: np.ndarray
) -> np.ndarray:
    """Flag texts whose bits per byte far exceed the baseline for their predicted language."""
    n_bytes = pc.binary_length(texts).to_numpy()
    baseline_bits = baselines[bits.argmin(axis=1)] * n_bytes
    return bits.min(axis=1) > COST_MARGIN * baseline_bits + CHANCE_BITS * np.sqrt(
        n_bytes
    )


def _predict_languages(
    documents: DataFrame, model: DataFrame, costs: Mapping[str, float]
) -> DataFrame:
    nodes = model.toArrow()
    languages = sorted(nodes["lang"].unique().to_pylist())
    if not languages:
        return select_texts(documents).selectExpr(
            "doc_id",
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "double(NULL) AS bits",
            "false AS is_costly",
        )
    order = pc.max(nodes["depth"]).as_py()
    baselines = np.array([costs.get(lang, np.nan) for lang in languages])
    model_bc = documents.sparkSession.sparkContext.broadcast(
        [
            nodes.filter(pc.equal(nodes["lang"], lang)).drop_columns("lang")
            for lang in languages
        ]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [ContextTree(lang_nodes) for lang_nodes in model_bc.value]
        for batch in bounded_batches(batches, BATCH_BYTES):
            bits = _code_lengths(trees, order, to_utf8_bytes(batch["text"]))
            min_bits = bits.min(axis=1)
            all_bits = np.column_stack(
                [bits, 8.0 * pc.binary_length(batch["text"]).to_numpy()]
            )
            score = np.exp2(-np.logaddexp2.reduce(min_bits[:, None] - all_bits, axis=1))
            best_lang = pa.array(languages).take(bits.argmin(axis=1))
            has_letter = pc.match_substring_regex(batch["text"], r"\pL")
            is_costly = _exceeds_baseline_cost(bits, batch["text"], baselines)
            if is_costly.any():
                outliers = to_utf8_bytes(batch["text"].filter(is_costly))
                lowered = pa.array(
                    text.decode(errors="replace").lower() for text in outliers
                )
                lowered_bits = _code_lengths(trees, order, to_utf8_bytes(lowered))
                is_costly[np.flatnonzero(is_costly)] = _exceeds_baseline_cost(
                    lowered_bits, lowered, baselines
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(has_letter, best_lang, UNDETERMINED),
                    "score": pc.if_else(has_letter, score, 0.0),
                    "bits": pc.if_else(has_letter, min_bits, None),
                    "is_costly": is_costly,
                }
            )

    schema = (
        "doc_id long, lang_pred string, score double, bits double, is_costly boolean"
    )
    return select_texts(documents).mapInArrow(predict, schema)


def filter_by_language(
    documents: DataFrame,
    model: DataFrame,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    costs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep documents confidently identified as one of ``languages`` (default: any in the model).

    The score alone does not reject an unseen language in a known script. Given ``costs`` from
    :func:`estimate_baseline_costs` on the model's training data, a text is also rejected if its
    code length exceeds ``COST_MARGIN`` times its language's baseline. Short texts have higher
    variance, so the threshold adds ``CHANCE_BITS`` times the square root of the length in bytes.
    A text also passes this check if its lowercased form is within the threshold.

    Columns are unchanged. If a row is rejected, so are all rows with the same id.
    """
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    if languages is not None:
        is_accepted &= col("lang_pred").isin(list(languages))
    predictions = _predict_languages(documents, model, costs or {})
    rejected_ids = materialize(
        predictions.where(~is_accepted | col("is_costly")).select("doc_id")
    )
    return filter_by_id(documents, rejected_ids, "left_anti")
