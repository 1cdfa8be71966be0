"""Language identification using a byte-level CNN over the full text of each document."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Columns,
    byte_view,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from tillworks.llm.byte_cnn import ByteCnn, train_byte_cnn
from tillworks.llm.tables import (
    doc_id,
    drop_rows,
    row_key,
    store,
    ensure_materialized,
    text_bytes,
)
from tillworks.operators.ordering import with_position

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_EXCERPT_BYTES = 512


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels. ``network`` is None if there are no languages."""

    languages: Sequence[str]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, averaged over all bytes."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, lengths, bounds = _split_into_windows(
            texts, overlap=self.network.width - 1
        )
        scores = sum_segments(
            self.network.probabilities(windows) * lengths[:, None], bounds
        )
        confidence = scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9)
        return np.array(self.languages, object)[scores.argmax(axis=1)], confidence


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 1000,
    max_documents: int = 50_000,
    **network_options,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a bounded sample of ``labelled_df``.

    Texts are sampled by hash, up to ``per_language`` distinct texts per language and
    ``max_documents`` in total. Each contributes a 512-byte excerpt from a pseudorandom offset.
    Rows with no language or no letters are ignored. ``network_options`` are passed to
    :func:`train_byte_cnn`.
    """
    sample = _sample_training_excerpts(
        labelled_df, per_language, max_documents
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("lot", "ascending")])
    if not sample.num_rows:
        return LanguageModel((), None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    windows, _, bounds = _split_into_windows(sample["text"].combine_chunks(), overlap=0)
    window_labels = np.repeat(labels.indices.to_numpy(), np.diff(bounds))
    network = train_byte_cnn(windows, window_labels, **network_options)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document from its text alone.

    Returns doc_id, lang_pred, score (0 to 1) and row_key. Texts that are null or have no letters
    get ``und`` with a score of 0, as do all texts if the model had no training data.
    """
    docs = ensure_materialized(docs)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.drop_columns("text").columns, *model.predict(batch["text"])

    texts_df = docs.select(
        row_key(docs), doc_id(), _has_letter().alias("has_letter"), text_bytes()
    )
    schema = (
        "row_key long, doc_id long, has_letter boolean, lang_pred string, score double"
    )
    return store(map_texts(texts_df, predict_batch, schema), "languages").selectExpr(
        "doc_id",
        f"IF(has_letter, lang_pred, '{UNDETERMINED}') AS lang_pred",
        "IF(has_letter, score, 0D) AS score",
        "row_key",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents that score at least ``min_score`` in one of ``languages`` (default: any).

    If the model had no training data, only texts with no letters are dropped.
    """
    if model.network is None:
        return docs.filter(_has_letter())
    docs = ensure_materialized(docs)
    lang_pred = F.col("lang_pred")
    is_allowed = (
        lang_pred != UNDETERMINED if languages is None else lang_pred.isin(*languages)
    )
    rejected_df = identify_languages(docs, model).filter(
        ~is_allowed | (F.col("score") < min_score)
    )
    return drop_rows(docs, row_key(docs), rejected_df.select("row_key"))


def _sample_training_excerpts(
    labelled_df: DataFrame, per_language: int, max_documents: int
) -> DataFrame:
    """Sample training excerpts by hash, so that only the sampled text is shuffled."""
    texts_df = (
        labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
        .select(F.col("lang").cast("string"), text_bytes())
        .withColumn("lot", F.xxhash64("text"))
    )
    hashes_df = store(texts_df.select("lang", "lot").distinct(), "lots")
    ranked_df = with_position(hashes_df, ["lot"], by=["lang"]).filter(
        F.col("position") <= per_language
    )
    sample_keys_df = F.broadcast(
        ranked_df.orderBy("position", "lang").limit(max_documents)
    )
    num_offsets = F.greatest(F.length("text") - _EXCERPT_BYTES + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod("lot", num_offsets).cast("int") + 1, _EXCERPT_BYTES
    )
    sample_df = texts_df.join(sample_keys_df, ["lang", "lot"], "semi").withColumn(
        "text", excerpt
    )
    return store(sample_df.distinct(), "language-sample")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def _split_into_windows(
    texts: pa.Array, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into fixed-size byte windows, padding with spaces at the end.

    Returns the windows, their unpadded lengths, and the offsets delimiting each text's windows.
    """
    data, offsets = byte_view(texts)
    stride = _WINDOW_BYTES - overlap
    window_counts = -(-np.diff(offsets) // stride)
    starts = (
        np.repeat(offsets[:-1], window_counts)
        + concat_ranges(0, window_counts) * stride
    )
    lengths = np.minimum(np.repeat(offsets[1:], window_counts) - starts, _WINDOW_BYTES)
    windows = sliding_window_view(np.pad(data, (0, _WINDOW_BYTES)), _WINDOW_BYTES)[
        starts
    ]
    windows[np.arange(_WINDOW_BYTES) >= lengths[:, None]] = ord(" ")
    return windows, lengths, lengths_to_offsets(window_counts)
