"""Detect personal data (PII) by bootstrapping from identifiers with a known format.

Seed identifiers and their context word patterns form a bipartite graph. A pattern gains confidence from the distinct
identifiers of one kind that it matches, and propagates that confidence to the unlabelled ones it also matches. These
then provide evidence for further patterns. The scoring follows Agichtein and Gravano's Snowball (2000).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from obslake.llm.identifiers import mentions
from obslake.llm.texts import with_arrow_columns
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_CONFIDENCE = 0.7
MAX_PASSES = 4

# Weight of an unlabelled identifier as negative evidence for a pattern. An identifier of another kind has full weight.
_UNLABELLED_WEIGHT = 0.25
# Negative pseudo-count added to every pattern, so a few chance co-occurrences cannot get it accepted.
_CONFIDENCE_SMOOTHING = 2.0

_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: bigint, end: bigint, value: string, patterns: array<string>>>"


class ExtractionResult(NamedTuple):
    """The ``documents`` with their spans, and the accepted ``patterns`` with their kind and confidence."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    max_passes: int = MAX_PASSES,
) -> ExtractionResult:
    """Return each row's ``keep`` columns and the PII ``spans`` in its ``text``, sorted by ``start``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``confidence``. Well-formed email
    and IP addresses, card numbers and international phone numbers are always reported, and serve as seeds. All other
    spans are ``discovered``: tokens with a digit or an at sign that match a pattern of at least ``min_confidence``
    anywhere in the corpus, or that ``seeds`` lists by ``kind`` and ``value``. Texts with no spans, including null and
    empty texts, get an empty list.

    Iteration stops when a pass finds nothing new, or after ``max_passes``, which limits semantic drift from the
    seeds. Duplicate texts add no evidence. Texts are read once, and identifiers are stored only as hashes.
    """
    scanned = with_arrow_columns(
        documents.select(struct(*keep).alias("kept"), "text"),
        _extract_mentions_batch,
        _MENTIONS_SCHEMA,
    )
    hashed = transform(
        "mentions",
        lambda mention: mention.withField("value", _instance_key(mention["value"])),
    )
    scanned = scanned.select(
        monotonically_increasing_id().alias("row"), "kept", hashed.alias("mentions")
    )
    scanned = materialize(scanned, "mentions")
    mentions_df = scanned.select("row", inline("mentions")).withColumnRenamed(
        "value", "instance"
    )

    labelled, patterns = _bootstrap_patterns(
        mentions_df, seeds, min_confidence, max_passes
    )
    candidates = mentions_df.filter("kind IS NULL").select(
        "row", "start", "end", "instance"
    )
    discovered = join_with_hot_key_broadcast(
        candidates, labelled, ["instance"], "mentions"
    ).filter("kind IS NOT NULL")
    span = struct("start", "end", "kind", "confidence", lit(True).alias("discovered"))
    spans_by_row = discovered.groupBy("row").agg(collect_list(span).alias("discovered"))

    spans = array_sort(
        concat(_well_formed_spans("mentions"), coalesce("discovered", array()))
    )
    joined = scanned.join(spans_by_row, "row", "left").select(
        col("kept").withField("spans", spans).alias("result")
    )
    return ExtractionResult(joined.select("result.*"), patterns)


def redact(documents: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with their kind in brackets. Overlapping spans merge under the first kind."""
    return with_arrow_columns(documents, _redact_batch, "text string", col("spans"))


def _bootstrap_patterns(
    mentions_df: DataFrame,
    seeds: DataFrame | None,
    min_confidence: float,
    max_passes: int,
) -> tuple[DataFrame, DataFrame]:
    """Alternate between scoring patterns and instances. Return the labelled instances and the accepted patterns."""
    edges = materialize(
        mentions_df.select("instance", explode("patterns").alias("pattern")).distinct(),
        "edges",
    )
    kinds = mentions_df.select("instance", "kind")
    if seeds is not None:
        kinds = kinds.union(seeds.select(_instance_key(col("value")), "kind"))
    instances = kinds.groupBy("instance").agg(
        count("*").alias("mentions"), F.min("kind").alias("kind")
    )
    instances = materialize(instances, "instances")
    seed_instances = labelled = instances.filter("kind IS NOT NULL").withColumn(
        "confidence", lit(1.0)
    )

    learned_count = 0
    for _ in range(max(max_passes, 1)):
        patterns = _score_patterns(edges, labelled).filter(
            col("confidence") >= min_confidence
        )
        patterns = materialize(patterns, "patterns")
        unlabelled = instances.filter("kind IS NULL").drop("kind")
        learned = materialize(
            unlabelled.join(_score_instances(edges, patterns), "instance"), "learned"
        )
        labelled = seed_instances.unionByName(learned)
        previous_count = learned_count
        learned_count = learned.count()
        if learned_count <= previous_count:
            break
    return labelled, patterns


def _score_patterns(edges: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return each pattern's best-supported ``kind``, with that support's share of all evidence as ``confidence``."""
    grouped = join_with_hot_key_broadcast(
        edges, labelled, ["instance"], "mentions"
    ).groupBy("pattern", "kind")
    support_by_kind = grouped.agg(
        count("*").alias("instances"), F.sum("confidence").alias("support")
    )
    best = F.max(struct("support", "kind"))
    evidence = (
        F.sum(coalesce("support", col("instances") * _UNLABELLED_WEIGHT))
        + _CONFIDENCE_SMOOTHING
    )
    return support_by_kind.groupBy("pattern").agg(
        best["kind"].alias("kind"),
        (best["support"] / evidence).alias("confidence"),
        F.sum("instances").alias("instances"),
    )


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the kind and confidence of each instance's best pattern. Patterns overlap too much to combine scores."""
    matched = join_with_hot_key_broadcast(
        edges, patterns, ["pattern"], "instances"
    ).filter("kind IS NOT NULL")
    best = F.max(struct("confidence", "kind"))
    return matched.groupBy("instance").agg(
        best["kind"].alias("kind"), best["confidence"].alias("confidence")
    )


def _instance_key(value: Column) -> Column:
    return xxhash64(lower(value))


def _well_formed_spans(column: str) -> Column:
    def to_span(mention: Column) -> Column:
        fields = (mention[name].alias(name) for name in ("start", "end", "kind"))
        return struct(
            *fields, lit(1.0).alias("confidence"), lit(False).alias("discovered")
        )

    return transform(
        F.filter(column, lambda mention: mention["kind"].isNotNull()), to_span
    )


def _extract_mentions_batch(texts: pa.Array) -> Iterator[tuple]:
    return ((mentions(text),) for text in texts.to_pylist())


def _redact_batch(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[str]]:
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        parts, position = [], 0
        for span in text_spans or []:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind']}]"]
            position = max(position, span["end"])
        yield ("".join(parts) + text[position:],)
