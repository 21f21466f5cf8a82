"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), used to train models for infilling.

Each text is split at two unit boundaries and the middle is moved to the end. Split points and forms are
derived from a hash of the seed and the id, so they are deterministic across tasks and retries. An indexable
skip list converts the two unit ranks to code point offsets, and Spark splits the text. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.llm.kernels.skip_list import SkipList
from pedalcover.llm.kernels.words import NOT_SPACE, flatten_texts, text_batch_slices
from pedalcover.llm.rows import text_or_empty, unique_column_name

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
UNITS = ("word", "line", "char")

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Sentinels:
    """The markers preceding the three segments. They must not overlap, or the text could not be restored."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        has_nested = any(left in right for left, right in permutations(markers, 2))
        pairs = product(markers, markers)
        if has_nested or any(
            right.startswith(left[offset:])
            for left, right in pairs
            for offset in range(1, len(left))
        ):
            raise ValueError(f"these sentinels overlap: {markers}")


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    suffix_first_percent: int = 50,
    unit: str = "word",
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add n_units, form, prefix_chars, middle_chars and fim_text to each document.

    `percent` of the documents are transformed. Of those, `suffix_first_percent` use the spm form (suffix,
    prefix, middle) and the others psm, with each segment preceded by its sentinel. The rest are plain and
    keep their text. prefix_chars and middle_chars count code points and are null for plain documents. A unit
    is a word with its leading ASCII whitespace, a line with its line feed, or a character; any trailing
    remainder counts as one more unit.

    Null and empty texts produce plain, empty output. Text containing a sentinel stays plain, so that
    `restore_text` is always exact. Long text is not truncated, and invalid UTF-8 bytes become U+FFFD. If the
    split points coincide, the middle is empty. Rows with the same id share their random draws, and a null id
    is treated as empty. Empty input produces an empty result. Other columns pass through, including nulls,
    unless their names collide with an output column.
    """
    if unit not in UNITS or not (
        0 <= percent <= 100 and 0 <= suffix_first_percent <= 100
    ):
        raise ValueError(
            f"unit must be one of {UNITS}, and percentages must lie between 0 and 100"
        )

    @F.arrow_udf("struct<units: bigint, first: bigint, second: bigint>")
    def compute_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        return pa.concat_arrays(
            [
                _choose_split_points(texts[batch], draws[:, batch], unit)
                for batch in text_batch_slices(texts, _BATCH_BYTES)
            ]
        )

    temp_columns = [
        unique_column_name(docs, base_name)
        for base_name in ("_text", "_draws", "_cuts", "_form")
    ]
    text, draws, splits, form = map(F.col, temp_columns)
    is_plain = (text == "") | (draws[2] % 100 >= percent)
    for marker in astuple(sentinels):
        is_plain |= text.contains(marker)
    temp_exprs = [
        F.make_valid_utf8(text_or_empty(text_column)),
        _random_draws(seed, id_column),
        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on an output column.
        compute_splits.asNondeterministic()(text, draws[0], draws[1]),
        F.when(is_plain, PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST),
    ]
    for name, expr in zip(temp_columns, temp_exprs):
        docs = docs.withColumn(name, expr)

    middle_start = splits["first"]
    middle_end = splits["second"]
    prefix = F.concat(F.lit(sentinels.prefix), F.left(text, middle_start))
    suffix = F.concat(F.lit(sentinels.suffix), F.substr(text, middle_end + 1))
    middle = F.concat(
        F.lit(sentinels.middle),
        F.substr(text, middle_start + 1, middle_end - middle_start),
    )
    rearranged = F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
    output_columns = {
        "n_units": splits["units"],
        "form": form,
        "prefix_chars": F.when(form != PLAIN, middle_start),
        "middle_chars": F.when(form != PLAIN, middle_end - middle_start),
        "fim_text": rearranged.when(
            form == SUFFIX_FIRST, F.concat(suffix, prefix, middle)
        ).otherwise(text),
    }
    return docs.withColumns(output_columns).drop(*temp_columns)


def restore_text(
    fim_text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the transformed text and its form."""

    def extract_segment(start_marker: str, end_marker: str | None = None) -> Column:
        remainder = F.substring_index(fim_text, start_marker, -1)
        return F.substring_index(remainder, end_marker, 1) if end_marker else remainder

    prefix, suffix, middle = astuple(sentinels)
    return (
        F.when(
            form == PREFIX_FIRST,
            F.concat(
                extract_segment(prefix, suffix),
                extract_segment(middle),
                extract_segment(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            F.concat(
                extract_segment(prefix, middle),
                extract_segment(middle),
                extract_segment(suffix, prefix),
            ),
        )
        .otherwise(fim_text)
    )


def _random_draws(seed: int, id_column: str) -> Column:
    """Return four unsigned 32-bit integers from the leading bytes of the SHA-256 of `<seed>:<id>`."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(id_column)), 256)
    return F.array(
        *(F.conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    )


def _choose_split_points(texts: pa.Array, draws: np.ndarray, unit: str) -> pa.Array:
    """Return each text's unit count and two split offsets in code points. All texts share one skip list."""
    content, offsets = flatten_texts(texts)
    is_char_start = (content & 0xC0) != 0x80
    is_unit_start = np.zeros(len(content) + 1, np.bool_)
    if unit == "word":
        in_word = np.frombuffer(content.tobytes().translate(NOT_SPACE), np.bool_)
        is_unit_start[1:-1] = in_word[:-1] & ~in_word[1:]
    elif unit == "line":
        is_unit_start[1:] = content == ord("\n")
    else:
        is_unit_start[:-1] = is_char_start
    is_unit_start[offsets] = True
    unit_starts = np.flatnonzero(is_unit_start[:-1])

    bounds = np.searchsorted(unit_starts, offsets)
    unit_counts = np.diff(bounds)
    ranks = bounds[:-1] + np.vstack(
        [np.zeros_like(unit_counts), np.sort(draws % (unit_counts + 1), axis=0)]
    )
    skip_list = SkipList(np.add.reduceat(is_char_start, unit_starts, dtype=np.int32))
    text_start, middle_start, middle_end = skip_list.chars_before(
        ranks.ravel()
    ).reshape(ranks.shape)
    return pa.StructArray.from_arrays(
        [unit_counts, middle_start - text_start, middle_end - text_start],
        ["units", "first", "second"],
    )
