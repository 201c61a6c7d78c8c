"""Extract the main text of web pages with a conditional random field over their DOM trees."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from riskloom.llm import arrays
from riskloom.llm.corpus import bounded_sample, sanitize_text
from riskloom.llm.dom import NodeKind
from riskloom.llm.page_features import PageBatch
from riskloom.llm.page_layouts import generate_labelled_layouts, generate_skewed_layouts
from riskloom.llm.tree_crf import UNKNOWN, TreeCrf

_EXTRACTION_SCHEMA = "text string, n_blocks bigint, n_kept bigint, confidence double"


def train_content_model(
    pages: DataFrame,
    max_pages: int = 100,
    max_page_bytes: int = 200_000,
    n_layouts: int = 400,
) -> TreeCrf:
    """Fit the model on a sample of up to ``max_pages`` ``html`` pages, plus synthetic layouts.

    Labels come from ``data-main-text="1"`` or ``"0"`` attributes. Where these are missing, labels
    are inferred from unambiguous markup. Only pages up to ``max_page_bytes`` are sampled, which
    bounds the sample size; extraction has no such limit.
    """
    eligible = pages.select(sanitize_text("html").alias("html"))
    eligible = eligible.filter(octet_length("html") <= max_page_bytes)
    sampled = bounded_sample(eligible, max_pages, pages.count())["html"].to_pylist()
    synthetic = [
        *generate_labelled_layouts(n_layouts),
        *generate_skewed_layouts(n_layouts // 10),
    ]
    batch = PageBatch([*synthetic, *sampled] or [""])
    explicit_labels = batch.given_labels()
    labels = batch.with_elements(
        np.where(explicit_labels == UNKNOWN, batch.markup_labels(), explicit_labels)
    )
    return TreeCrf.fit(batch.forest, batch.features, batch.kinds, labels, len(NodeKind))


def extract_main_text(
    pages: DataFrame, model: TreeCrf, threshold: float = 0.5
) -> DataFrame:
    """Keep the text blocks whose marginal probability of being content is at least ``threshold``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Returns one row per input row: ``page_id``, ``url``,
    ``text``, ``n_blocks``, ``n_kept`` and ``confidence`` (the minimum over the page's blocks).

    Null pages, empty pages and pages without content give an empty string. Malformed markup is
    repaired and long pages are parsed in full. Ids and URLs pass through, even if null or
    duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    sanitized = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    schema = StructType(
        [*sanitized.drop("html").schema, *StructType.fromDDL(_EXTRACTION_SCHEMA)]
    )
    return sanitized.mapInArrow(partial(_extract_partition, model, threshold), schema)


def extract_main_text_batch(
    pages: list[str], model: TreeCrf, threshold: float = 0.5
) -> dict[str, pa.Array]:
    """Compute the columns that :func:`extract_main_text` adds, for one batch of pages."""
    batch = PageBatch(pages)
    probs = model.marginals(batch.forest, batch.features, batch.kinds)[batch.is_text]
    page_idx = batch.forest.tree[batch.is_text]
    is_content = probs >= threshold
    n_kept = np.bincount(page_idx[is_content], minlength=len(pages))
    confidence = np.ones(len(pages))
    np.minimum.at(confidence, page_idx, np.where(is_content, probs, 1 - probs))
    blocks = arrays.list_column(
        pa.array(batch.texts, pa.string()).filter(is_content), n_kept
    )
    return {
        "text": pc.binary_join(blocks, "\n\n"),
        "n_blocks": pa.array(np.bincount(page_idx, minlength=len(pages))),
        "n_kept": pa.array(n_kept),
        "confidence": pa.array(confidence),
    }


def _extract_partition(
    model: TreeCrf, threshold: float, batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, columns=["html"]):
        extracted = extract_main_text_batch(batch["html"].to_pylist(), model, threshold)
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **extracted}
        )
