"""Train a language identification model on labelled documents and detect document languages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from riskloom.llm import arrays
from riskloom.llm.corpus import lot, sanitize_text
from riskloom.llm.language_model import LanguageModel, Subwords
from riskloom.runtime import collect_bounded, local_table

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_SUBWORDS_PER_EXAMPLE = 512
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"


def train_language_model(
    labelled_df: DataFrame, max_examples: int = 8_000
) -> LanguageModel | None:
    """Fit a model on at most ``max_examples`` rows, sampled evenly across ``lang`` values.

    Each example is a fixed number of subwords sampled across its text, so the sample size is
    bounded regardless of text length. Rows with no label or no letters are skipped, and duplicates
    are dropped. Returns ``None`` if no training examples remain.
    """
    df = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    lang_counts = collect_bounded(
        df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    fractions = [
        (lang, max_examples / len(lang_counts) / n_rows) for lang, n_rows in lang_counts
    ]
    fractions = local_table(df.sparkSession, fractions, "lang string, share double")
    candidates = df.join(broadcast(fractions), "lang").withColumn(
        "lot", lot("lang", "text")
    )
    examples = (
        candidates.filter("lot < share")
        .select("lang", "lot", "text")
        .mapInArrow(
            _build_examples,
            "lang string, lot double, n_subwords bigint, buckets binary",
        )
        .dropDuplicates(["lang", "lot"])
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    if not len(examples):
        return None
    buckets, _ = arrays.raw_bytes(examples["buckets"].combine_chunks())
    return LanguageModel.fit(
        buckets.view(np.int32).reshape(len(examples), -1),
        examples["n_subwords"].to_numpy(),
        examples["lang"].to_pylist(),
    )


def detect_language(model: LanguageModel | None, min_score: float = 0.5) -> Column:
    """Classify the full ``text``, returning a struct of ``lang_pred``, ``score`` and ``rejected``.

    The score is the calibrated probability that the prediction is correct. A text is rejected if it
    scores below ``min_score``, or if too few of its subwords were seen in training (for example,
    because it uses an unknown script).

    Null texts and texts with no letters are labelled ``und``, scored 0 and rejected. Without a
    model, all other texts are also ``und`` but are not rejected, as there is no basis for doing so.
    Ties are broken by language name. Only ``text`` is read, so identical texts get identical
    predictions.
    """

    @arrow_udf(_PREDICTION_TYPE)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return _predict_languages(model, min_score, texts)

    # Marked non-deterministic only to stop the optimizer from re-evaluating it for each reference.
    return predict_udf.asNondeterministic()(sanitize_text())


def drop_rejected(
    documents: DataFrame, model: LanguageModel | None, **options
) -> DataFrame:
    """Filter out rows rejected by :func:`detect_language`, preserving all columns."""
    return documents.filter(~detect_language(model, **options)["rejected"])


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _build_examples(batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches):
        batch = batch.filter(_has_letter(batch["text"]))
        subwords = Subwords(batch["text"])
        buckets = subwords.spread(_SUBWORDS_PER_EXAMPLE).astype(np.int32)
        offsets = np.arange(len(batch) + 1) * _SUBWORDS_PER_EXAMPLE
        rows = batch.drop_columns("text").append_column(
            "n_subwords", pa.array(subwords.counts)
        )
        yield rows.append_column(
            "buckets", arrays.binary_column(buckets.ravel(), offsets)
        )


def _predict_languages(
    model: LanguageModel | None, min_score: float, texts: pa.Array
) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, dtype=object)
    scores = np.zeros(len(texts))
    rejected = ~_has_letter(texts)
    if model:
        valid_idx = np.flatnonzero(~rejected)
        for chunk in arrays.slice_by_budget(
            pc.binary_length(texts).to_numpy()[valid_idx], 1 << 20
        ):
            rows = valid_idx[chunk]
            probabilities, has_coverage = model.predict(texts.take(rows))
            labels[rows] = np.array(model.languages, dtype=object)[
                probabilities.argmax(axis=1)
            ]
            scores[rows] = probabilities.max(axis=1)
            rejected[rows] = (scores[rows] < min_score) | ~has_coverage
    columns = [pa.array(labels, pa.string()), scores, rejected]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])
