"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pedalcover.llm.rows import column
from tests.building import make_df

# Column names used internally by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "variant start owner name salt label weight count fold target kept score size shard epoch n_words fingerprint "
    "hit_spans _key _values _fields _findings _place _target _salt _bucket a.b form runs offset _text _cuts _found"
).split()

EDGE_CASE_DOCUMENTS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n"),
    (None, None),
    (None, "a row without an id has words like any other row has, and enough of them"),
    (1004, "a row without an id has words like any other row has, and enough of them"),
    (
        1005,
        "this row is filed twice under one id, with the very same text in it both times",
    ),
    (
        1005,
        "this row is filed twice under one id, with the very same text in it both times",
    ),
    (
        1005,
        "this row is filed twice under one id,  with the very same text in it both times",
    ),
    (1005, "and once more with another text"),
    (
        1006,
        "this row is filed twice under one id, with the very same text in it both times",
    ),
    (-7, "\U0001f6b2 ÜBER all\x0bzero\x00byte\x1fand\x85more "),
]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with a `row_no` index and extra columns with conflicting names."""
    indexed_df = make_df(
        spark,
        f"{schema}, row_no int",
        [(*row, row_no) for row_no, row in enumerate(rows)],
    )
    return indexed_df.repartition(3, "row_no").withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_in_input_order(result: DataFrame, *added_cols: str) -> list[Row]:
    """Collect the added columns in input order, asserting that the passthrough columns are unchanged."""
    passthrough_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in added_cols
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert set(result.columns) - {"doc_id", "text", "source", "row_no"} == {
        *passthrough_cols,
        *added_cols,
    }
    rows = sorted(
        result.select(
            "row_no", F.array(*map(column, passthrough_cols)), F.struct(*added_cols)
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        (row_no, passthrough_cols) for row_no in range(len(rows))
    ]
    return [row[2] for row in rows]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def expand_spans(spans: Iterable[Sequence[int]]) -> list[int]:
    """Expand spans into word indices. Spans must be sorted, non-overlapping and non-adjacent."""
    bounds = [bound for span in spans for bound in span]
    assert bounds == sorted(set(bounds))
    return [index for start, end in spans for index in range(start, end)]


def min_doc_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
