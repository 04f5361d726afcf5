"""Format conversations as training text with a loss mask, and audit the result."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    nvl,
)
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from obslake.llm.chat_grammar import INSTRUCT, ChatTemplate
from obslake.llm.texts import whole_text
from obslake.operators.skew import MAX_HOT_KEYS
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

TURNS_PER_SECTION = 10_000
MAX_PART_CHARS = 4_000_000

_MAX_BATCH_CHARS = 4_000_000
_PART_SCHEMA = "section bigint, part bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_NULL_DIGESTS = (None,) * 5


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = TURNS_PER_SECTION,
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, a numeric ``turn``, ``role`` and ``text`` as ``formatted`` conversations.

    ``loss_spans`` are the code point ranges of ``formatted`` that contain the text of ``loss_roles``. Each turn is
    escaped until it round-trips through the parser, and each full rendering is parsed again and checked against its
    source.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows become duplicate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are dropped.

    Turns are shuffled once and streamed in order. Most conversations produce one row, with ``is_whole`` true and
    ``section`` and ``part`` set to 0. The longest are split across tasks into sections of about ``section_turns``
    turns, and a section longer than ``max_part_chars`` is split into multiple parts. Both splits happen at turn
    boundaries, and nothing is truncated.
    """
    rows = turns_df.select(
        "conv_id", "turn", whole_text("role").alias("role"), whole_text().alias("text")
    )
    sections_df = _with_section(rows, section_turns).repartition("conv_id", "section")
    sorted_df = sections_df.sortWithinPartitions(
        "conv_id", "section", asc_nulls_last("turn"), "role", "text"
    )
    render = partial(_format_conversation, template, loss_roles, max_part_chars)
    return _map_conversations(sorted_df, render, f"is_whole boolean, {_PART_SCHEMA}")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Compute digests of what a trainer would read from :func:`format_conversations` output, one row per ``conv_id``.

    - ``n_turns`` and ``turns_sha256``: count and hash of the parsed turns, hashed as role and text, each followed by
      a line feed.
    - ``loss_chars`` and ``loss_sha256``: length and hash of the unescaped text under the loss mask.
    - ``formatted_chars``: total length of all parts.

    Unsplit conversations are hashed map-side, so their text is not shuffled. SHA-256 must be computed sequentially,
    so the parts of a split conversation are streamed through a single task, one at a time.
    """
    parts_df = formatted_df.select(
        "conv_id", "is_whole", "section", "part", "formatted", "loss_spans"
    )
    partial_df = _map_conversations(
        parts_df,
        partial(_audit_unsplit_conversation, template),
        f"{_DIGEST_SCHEMA}, {_PART_SCHEMA}",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_conversations(
        sorted_df, partial(_audit_split_conversation, template), _DIGEST_SCHEMA
    )


def _with_section(rows: DataFrame, section_turns: int) -> DataFrame:
    """Add a ``section`` column that splits the longest conversations into equal-width ``turn`` ranges.

    At most ``MAX_HOT_KEYS`` conversations are split, which bounds the broadcast size. All others get a null
    ``section``, and any that were excluded by this cap hold less than ``1 / MAX_HOT_KEYS`` of the rows each.
    """
    sizes_df = rows.groupBy(col("conv_id").alias("long_id")).agg(
        count("*").alias("turns"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").alias("last"),
    )
    hot_keys_df = (
        sizes_df.where(col("turns") > section_turns)
        .orderBy(desc("turns"), "long_id")
        .limit(MAX_HOT_KEYS)
    )
    relative_position = nvl(
        (col("turn") - col("first")) / (col("last") - col("first") + 1), lit(1.0)
    )
    section = floor(relative_position * ceil(col("turns") / section_turns))
    joined_df = rows.join(
        broadcast(hot_keys_df), col("conv_id").eqNullSafe(col("long_id")), "left"
    )
    return joined_df.select(*rows.columns, section.alias("section"))


def _map_conversations(df: DataFrame, func: Callable, output_ddl: str) -> DataFrame:
    """Apply ``func`` to each group of consecutive rows sharing a ``conv_id``. It yields tuples of ``output_ddl``."""
    schema = StructType(
        [StructField("conv_id", df.schema[0].dataType), *StructType.fromDDL(output_ddl)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            (key, *result)
            for key, group in groupby(rows, itemgetter(0))
            for result in func(group)
        )
        for output_rows in _batch_by_chars(results, _MAX_BATCH_CHARS):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, schema)


def _batch_by_chars(rows: Iterable[tuple], max_chars: int) -> Iterator[list[tuple]]:
    """Batch consecutive rows up to ``max_chars``, sizing each by its longest string. Oversized rows are batched alone."""
    batch, batch_chars = [], 0
    for row in rows:
        row_chars = max(len(value) for value in row if isinstance(value, str))
        if batch and batch_chars + row_chars > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(row)
        batch_chars += row_chars
    if batch:
        yield batch


def _format_conversation(
    template: ChatTemplate,
    loss_roles: Sequence[str],
    max_chars: int,
    rows: Iterable[tuple],
) -> Iterator[tuple]:
    for section, section_rows in groupby(rows, itemgetter(-1)):
        rendered_turns = (
            (role, text, template.render_turn(role, text))
            for _, _, role, text, _ in section_rows
        )
        for part, (turns, next_turns) in enumerate(
            pairwise(chain(_batch_by_chars(rendered_turns, max_chars), [None]))
        ):
            formatted = template.begin + "".join(rendered for _, _, rendered in turns)
            parsed_turns = list(template.parse(formatted))
            if [(turn.role, turn.text) for turn in parsed_turns] != [
                (role, text) for role, text, _ in turns
            ]:
                raise ValueError(
                    "a rendered conversation does not parse back to its turns"
                )
            is_whole = section is None and part == 0 and next_turns is None
            loss_spans = [
                (turn.start, turn.end)
                for turn in parsed_turns
                if turn.role in loss_roles
            ]
            yield is_whole, section or 0, part, formatted, loss_spans


def _audit_unsplit_conversation(
    template: ChatTemplate, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Replace the text of an unsplit conversation with its digests. Parts of a split conversation pass through."""
    for _, is_whole, section, part, *content in rows:
        if is_whole:
            yield *_compute_digests(template, [content]), section, part, None, None
        else:
            yield *_NULL_DIGESTS, section, part, *content


def _audit_split_conversation(
    template: ChatTemplate, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Compute the digests that :func:`_audit_unsplit_conversation` left null. Existing digests pass through."""
    first_row = next(rows)
    _, *digests, _, _, formatted, _ = first_row
    yield (
        tuple(digests)
        if formatted is None
        else _compute_digests(template, chain([first_row], rows))
    )


def _compute_digests(template: ChatTemplate, parts: Iterable[Sequence]) -> tuple:
    turns_digest, loss_digest = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for *_, formatted, loss_spans in parts:
        formatted_chars += len(formatted)
        for turn in template.parse(formatted):
            turns_digest.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in loss_spans:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_digest.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
