"""Detect and redact PII in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from gustline.llm.columns import sanitize_text
from gustline.llm.pii.arrays import let, prefix_max_ends, replace_spans
from gustline.llm.pii.model import SpanModel, default_span_model
from gustline.llm.pii.patterns import (
    find_candidate_matches,
    find_strict_matches,
    may_contain_pii,
)

_SPAN_FIELDS = ("start", "end", "kind", "certain", "probability")


def _to_sortable_span(match: Column, is_certain: bool, probability: Column) -> Column:
    """Build a span struct that sorts after any span containing it. Equal ranges sort by descending confidence."""
    return struct(
        match["start"].alias("start"),
        (-match["end"]).alias("shortness"),
        lit(not is_certain).alias("is_guess"),
        (-probability).alias("doubt"),
        match["kind"].alias("kind"),
        match["end"].alias("end"),
    )


def _from_sortable_span(ranked: Column) -> Column:
    values = (
        ranked["start"],
        ranked["end"],
        ranked["kind"],
        ~ranked["is_guess"],
        -ranked["doubt"],
    )
    return struct(
        *(value.alias(name) for value, name in zip(values, _SPAN_FIELDS, strict=True))
    )


def _drop_covered_candidates(ranked: Column) -> Column:
    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            ranked, lambda span, i: ~span["is_guess"] | (span["end"] > max_ends[i])
        )

    return let(prefix_max_ends(ranked), drop_covered)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    strict_spans = transform(
        find_strict_matches(text),
        lambda match: _to_sortable_span(match, True, lit(1.0)),
    )
    scored_spans = transform(
        find_candidate_matches(text),
        lambda match: _to_sortable_span(match, False, model.probability(match)),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: -span["doubt"] >= model.threshold(span["kind"])
    )
    spans = transform(
        let(sort_array(concat(strict_spans, accepted_spans)), _drop_covered_candidates),
        _from_sortable_span,
    )
    return when(may_contain_pii(text), spans).otherwise(array())


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a `spans` column with the PII found in each row's `text`, sorted by start and then by descending length.

    Each span has `start` and `end` in code points, a `kind`, a `certain` flag and a `probability`. Certain spans are
    email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers; they are always kept,
    even if different kinds overlap. Candidates accepted by the model are added unless another span contains them.

    A null or empty text has no spans. Each row, including duplicates, is scanned independently and without truncation.
    Other columns are preserved, but an existing `spans` column is overwritten. Empty input gives empty output.
    """
    model = model or default_span_model(docs.sparkSession)
    return docs.withColumn(
        "spans", let(sanitize_text(), lambda text: _detect_spans(text, model))
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace the PII that `find_personal_data` detects in `text` with placeholders such as `[EMAIL]`.

    Overlapping spans share the first one's placeholder. Null texts, texts without PII and other columns are unchanged.
    """
    model = model or default_span_model(docs.sparkSession)

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    def redact_text(text: Column) -> Column:
        return let(
            _detect_spans(text, model),
            lambda spans: when(
                size(spans) > 0, replace_spans(text, spans, build_placeholder)
            ),
        )

    return docs.withColumn("text", coalesce(let(sanitize_text(), redact_text), "text"))
