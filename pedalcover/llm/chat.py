"""Format chat logs as training text, dropping partial snapshots of longer conversations.

A service that logs the full history on every request stores each conversation once per turn. A rolling
hash over the turns identifies every prefix of every conversation; an anti-join then keeps the conversations
that are not a proper prefix of another. Deduplication uses only digests; text is shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.rows import text_or_empty
from pedalcover.operators.columns import with_columns_once
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.ranking import with_running_totals
from pedalcover.operators.staging import materialize, get_table_size, stage_table

_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["high", "low"]
_TURN_WINDOW = "PARTITION BY conv_id, part ORDER BY turn NULLS LAST, digest"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text. Defaults to the ChatML markers."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    @property
    def markers(self) -> list[str]:
        """The start and end markers of a turn, which must be escaped in its content."""
        return [
            marker
            for delimiter in (self.before_role, self.after_text)
            if (marker := delimiter.strip())
        ]


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Deduplicate and render conversations from a table of conv_id, turn, role and text, one row per turn.

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one. Among identical
    conversations, the smallest conv_id is kept. The result has conv_id, n_turns and n_copies, plus each turn's
    0-based index (`place`), role, rendered text and character offset in the conversation (`start`). Turns of
    the trained role have a loss_span (0-based, end exclusive) covering their content and end marker.
    Conversations are processed in parts of `part_turns` turns; this setting does not affect the result.

    To prevent turn injection, the first character of any marker in a role or text is percent-encoded and the
    turn is flagged as `escaped`. Null text is treated as empty, long text is not truncated, and a null role
    becomes the template's `missing_role`. Null turn numbers sort last. Duplicate rows count once; distinct
    turns with the same number are ordered by digest. Rows with a null conv_id are dropped. Empty input
    produces an empty result, and other columns are ignored.
    """
    rendered = _render_turns(_split_into_parts(turns, template, part_turns), template)
    prefixes = stage_table(_prefix_hashes(rendered, part_turns))
    by_full_hash = prefixes.filter("is_last").groupBy(
        *_HASH_COLUMNS, *aliased_exprs(n_turns="place")
    )
    deduplicated = by_full_hash.agg(
        *aliased_exprs(conv_id="min(conv_id)", n_copies="count(*)")
    )
    maximal = deduplicated.join(
        prefixes.filter("NOT is_last").select(_HASH_COLUMNS).distinct(),
        _HASH_COLUMNS,
        "anti",
    )
    parts = (
        prefixes.select(*_PART_KEY, "chars_before").distinct().join(maximal, "conv_id")
    )

    is_new = F.expr(
        f"NOT struct(turn, digest) <=> lag(struct(turn, digest)) OVER ({_TURN_WINDOW})"
    )
    indexed_turns = (
        rendered.withColumn("is_new", is_new)
        .filter("is_new")
        .select(
            "*",
            *aliased_exprs(
                place=f"part * {part_turns}L + row_number() OVER ({_TURN_WINDOW}) - 1"
            ),
            *aliased_exprs(
                in_part=f"sum(length(piece)) OVER ({_TURN_WINDOW} ROWS UNBOUNDED PRECEDING) - length(piece)"
            ),
        )
    )
    start = F.col("chars_before") + F.col("in_part")
    loss_span = F.struct(
        (start + F.col("opening_chars")).alias("start"),
        (start + F.length("piece")).alias("end"),
    )
    return indexed_turns.join(parts, _PART_KEY).select(
        "conv_id",
        "n_turns",
        "n_copies",
        "place",
        "role",
        F.col("piece").alias("text"),
        start.alias("start"),
        F.when(F.col("role") == template.trained_role, loss_span).alias("loss_span"),
        "escaped",
    )


def assemble_conversations(formatted: DataFrame) -> DataFrame:
    """Aggregate each conversation's turns into one row of conv_id, n_turns, n_copies, text, loss_spans and escaped.

    Intended for trainers that expect this format. Unlike the per-turn output, each conversation must fit in one row.
    """
    return formatted.groupBy("conv_id", "n_turns", "n_copies").agg(
        *aliased_exprs(
            text="array_join(sort_array(collect_list(struct(place, text))).text, '')",
            loss_spans="sort_array(collect_list(loss_span))",
            escaped="bool_or(escaped)",
        )
    )


def _split_into_parts(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Add a content digest and a part number to each turn. Only long conversations need sorting."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role))
    df = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), text_or_empty("text").alias("text")
    )
    df = df.withColumn(
        "digest", F.expr("unhex(sha2(concat(length(role), ':', role, text), 256))")
    )
    long_conversations = materialize(
        df.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    if not get_table_size(long_conversations).rows:
        # A plain literal would be constant-folded into downstream keys, so those steps could no longer share a shuffle.
        return with_columns_once(df, {"part": F.lit(0)})
    short_df, long_df = (
        lookup_join(df, long_conversations, ["conv_id"], how=how)
        for how in ("anti", "semi")
    )
    sort_keys = ["conv_id", "turn", "digest"]
    numbered = with_running_totals(
        long_df.select(sort_keys).distinct(),
        list(map(F.asc_nulls_last, sort_keys)),
        number="1",
    )
    with_offsets = with_group_aggregates(
        numbered, ["conv_id"], first_number="min(number)"
    )
    parts = with_offsets.select(
        *sort_keys,
        *aliased_exprs(part=f"int((number - first_number) div {part_turns})"),
    )
    long_df = lookup_join(
        long_df.distinct(), parts, sort_keys, ["part"], null_safe=True
    )
    return short_df.withColumn("part", F.lit(0)).union(long_df)


def _prefix_hashes(rendered: DataFrame, part_turns: int) -> DataFrame:
    """Compute a 128-bit hash of the prefix ending at each turn, and the character offset of the turn's part.

    The rolling hash is an XOR of position-keyed terms, so each part is hashed independently and then
    combined with the hashes of the preceding parts.
    """
    turns = rendered.select(
        *_PART_KEY, "turn", "digest", F.length("piece").alias("chars")
    ).distinct()
    indexed_turns = turns.withColumn(
        "place", F.expr(f"part * {part_turns}L + row_number() OVER ({_TURN_WINDOW})")
    )
    hashes = (
        F.xxhash64(F.lit(name), "place", "digest").alias(name) for name in _HASH_COLUMNS
    )
    turn_hashes = stage_table(
        indexed_turns.select(*_PART_KEY, "place", "chars", *hashes)
    )

    xor_aggs = (F.bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    totals = turn_hashes.groupBy(*_PART_KEY).agg(
        *aliased_exprs(place="max(place)", chars="sum(chars)"), *xor_aggs
    )
    prior_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offsets = totals.select(
        *_PART_KEY,
        F.max("place").over(Window.partitionBy("conv_id")).alias("last_place"),
        F.coalesce(F.sum("chars").over(prior_parts), F.lit(0)).alias("chars_before"),
        *(
            F.coalesce(F.bit_xor(name).over(prior_parts), F.lit(0)).alias(
                f"{name}_before"
            )
            for name in _HASH_COLUMNS
        ),
    )
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return turn_hashes.join(part_offsets, _PART_KEY).select(
        *_PART_KEY,
        "place",
        "chars_before",
        *(
            F.bit_xor(name)
            .over(running_window)
            .bitwiseXOR(F.col(f"{name}_before"))
            .alias(name)
            for name in _HASH_COLUMNS
        ),
        *aliased_exprs(is_last="place = last_place"),
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Apply the template to each turn, replacing `text` with the rendered `piece`."""
    role = _escape_markers(F.col("role"), [*template.markers, template.after_role])
    text = _escape_markers(F.col("text"), template.markers)
    header = F.concat(F.lit(template.before_role), role, F.lit(template.after_role))
    output_columns = {
        "piece": F.concat(header, text, F.lit(template.after_text)),
        "opening_chars": F.length(header),
        "escaped": (role != F.col("role")) | (text != F.col("text")),
    }
    return turns.withColumns(output_columns).drop("text")


def _escape_markers(text: Column, markers: list[str]) -> Column:
    for marker in filter(None, markers):
        text = F.replace(
            text,
            F.lit(marker),
            F.lit(f"%{marker[0].encode().hex('%').upper()}{marker[1:]}"),
        )
    return text
