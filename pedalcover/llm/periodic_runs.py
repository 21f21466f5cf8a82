"""Detect and collapse periodic repetition, as found in spam, scraped tables and degenerate model output.

Each document is processed within its partition, so there is no shuffle and no risk of key skew.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pedalcover.llm.kernels.diagonals import Run, RunRule, find_runs_in_texts
from pedalcover.llm.kernels.words import (
    NOT_SPACE,
    Words,
    merge_spans,
    text_batch_slices,
)
from pedalcover.llm.rows import column, text_or_empty, unique_column_name

_RUNS_TYPE = pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "runs": _RUNS_TYPE,
        "n_dropped": pa.int64(),
        "rest": pa.binary(),
    }
)
_BATCH_BYTES = 1 << 20


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `runs`, `n_dropped` and `collapsed_text` to each document.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span in which words `period`
    positions apart are equal, using the smallest such period. It must cover at least `min_words` words and
    `min_repeats` periods; the period length is unbounded. `runs` lists each run's start (a zero-based word
    index), length and period, sorted by start and then period. Runs may overlap or be nested.
    `collapsed_text` omits the `n_dropped` words that fall within any run after its first period.

    Null or empty text has no words and is left unchanged. Very long texts are searched in full, in roughly
    O(n log n) time; quadratic time is possible only when `min_repeats` is 2. Duplicate rows get identical
    results, and empty input produces empty output. Other columns pass through, including nulls, unless their
    names collide with an output column.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("a run needs at least one word and two repeats")
    rule = RunRule(min_words, min_repeats)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def collapse_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_batch(texts[row_slice], rule)
                for row_slice in text_batch_slices(texts, _BATCH_BYTES)
            ]
        )

    result_column = unique_column_name(docs, "_findings")
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for filters on its output.
    annotated = docs.withColumn(
        result_column, collapse_runs.asNondeterministic()(text_or_empty(text_column))
    )
    results = {
        name: F.col(result_column)[name] for name in ("n_words", "runs", "n_dropped")
    }
    collapsed = F.coalesce(
        F.col(result_column)["rest"].cast("string"), column(text_column)
    )
    return annotated.withColumns({**results, "collapsed_text": collapsed}).drop(
        result_column
    )


def _collapse_batch(texts: pa.Array, rule: RunRule) -> pa.Array:
    words = Words(texts, NOT_SPACE)
    text_indices = words.text_numbers
    runs_by_text = defaultdict(list)
    for run in find_runs_in_texts(words.encoded()[1], text_indices, rule):
        i = text_indices[run.start]
        runs_by_text[i].append(run._replace(start=run.start - int(words.bounds[i])))

    results = [(count, [], 0, None) for count in words.counts.tolist()]
    for i, runs in runs_by_text.items():
        starts, lengths, periods = np.array(runs).T
        drop_starts, drop_ends = merge_spans(starts + periods, starts + lengths)
        sorted_runs = sorted(runs, key=lambda run: (run.start, run.period))
        results[i] = (
            results[i][0],
            sorted_runs,
            int((drop_ends - drop_starts).sum()),
            words.without(i, drop_starts, drop_ends),
        )
    return pa.array(results, _RESULT_TYPE)
