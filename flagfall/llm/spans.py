"""Helpers for text spans: arrays of structs with a ``kind``, a ``start`` and an exclusive ``end`` in code points."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.llm.tasks import apply_arrow

SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}


def filter_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share one marker."""

    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                _replace_spans(text, row_spans) if row_spans else text
                for text, row_spans in pairs
            ],
            pa.string(),
        )

    return apply_arrow(redact, "string", text, spans)


def _replace_spans(text: str, spans: Iterable[Mapping]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
