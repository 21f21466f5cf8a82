from __future__ import annotations

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pedalcover.llm import recipe
from pedalcover.llm.rows import stage_rows
from tests.building import read_table_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
)
from tests.metering import new_folders


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    quality = {
        label_row["doc_id"]: label_row["quality"]
        for label_row in read_table_rows(data_dir, "labels")
    }
    good_ids = sorted((n for n in quality if quality[n]), key=lambda n: len(texts[n]))
    passage = read_table_rows(data_dir, "benchmark")[0]["text"]
    injected = {
        2000: texts[good_ids[-1]],
        2001: f"{texts[good_ids[-1]]} ending",
        2002: f"{texts[good_ids[60]]} {passage}",
    }
    rows = [(n, text, f"source {n % 4}") for n, text in (texts | injected).items()]
    rows += [(*row, None) for row in EDGE_CASE_DOCUMENTS]
    docs = make_documents_df(spark, rows, "doc_id bigint, text string, source string")

    columns, counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_rows(stage(spark, docs, str(data_dir)))
        result = docs.collect()
        assert docs.columns == columns + ["slot"] * (name == "sharding")
        assert all(row[:3] == rows[row.row_no] for row in result)
        passthrough_columns = (
            set(CONFLICTING_COLUMN_NAMES) - {"shard"}
            if name == "sharding"
            else CONFLICTING_COLUMN_NAMES
        )
        assert all(result[0][column] == column for column in passthrough_columns)
        counts_by_stage[name] = Counter(row.doc_id for row in result)

    filtered, deduplicated, decontaminated, mixed, sharded = counts_by_stage.values()
    assert sum(n in filtered for n in good_ids) > 0.99 * len(good_ids)
    assert sum(n in filtered for n in quality.keys() - good_ids) < 0.2 * len(
        quality.keys() - good_ids
    )
    assert injected.keys() <= filtered.keys()
    assert injected.keys() & deduplicated.keys() == {2002}
    assert 2002 not in decontaminated and decontaminated <= deduplicated <= filtered
    assert decontaminated.total() > 0.8 * filtered.total()
    assert (
        mixed.keys() <= decontaminated.keys()
        and mixed <= decontaminated + decontaminated
    )
    assert 1.4 < mixed.total() / decontaminated.total() < 1.6
    assert sharded == mixed


@pytest.fixture(scope="module")
def odd_rows(data_root):
    """Return edge-case rows keyed by case name, built from high-quality sample texts with unlabelled IDs."""
    data_dir = data_root / "sf0.01"
    good_ids = {
        label_row["doc_id"]
        for label_row in read_table_rows(data_dir, "labels")
        if label_row["quality"]
    }
    texts = [
        doc["text"]
        for doc in read_table_rows(data_dir, "documents")
        if doc["doc_id"] in good_ids and doc["lang"] == "en"
    ]
    # Reverse the word order to preserve the vocabulary without matching any benchmark passage.
    first, second, third, fourth, *_ = (
        " ".join(text.split()[::-1]) for text in texts if len(text) > 1500
    )
    passage = read_table_rows(data_dir, "benchmark")[0]["text"]
    return {
        "null": (-1, None, None),
        "empty": (-2, "", None),
        "long": (-3, f"{first} " * (1_000_000 // len(first)), "long"),
        "tied": (-4, second, "web"),
        "tied, smaller id": (-5, second, "web"),
        "tied, no id": (None, second, "web"),
        **dict.fromkeys(["repeated", "repeated again"], (-6, third, "web")),
        **dict.fromkeys(["leak", "leak again"], (-7, f"{fourth} {passage}", "web")),
    }


@pytest.fixture
def alone(spark, data_root, odd_rows):
    """Return a helper that runs one stage on the edge cases plus any extra rows and counts output rows per case."""

    def run_stage(stage, extra_rows=()):
        rows = [*odd_rows.values(), *extra_rows]
        docs = make_documents_df(
            spark, rows, "doc_id bigint, text string, source string"
        )
        result = stage(spark, docs, str(data_root / "sf0.01")).collect()
        assert all(
            row[:3] == rows[row.row_no] and row["a.b"] == "a.b" for row in result
        )
        return Counter(
            list(odd_rows)[row.row_no] for row in result if row.row_no < len(odd_rows)
        )

    return run_stage


def test_quality_stage_keeps_high_quality_edge_cases_and_treats_null_as_empty(
    alone, odd_rows, data_root
):
    labelled_rows = [
        (doc["doc_id"], doc["text"], None)
        for doc in read_table_rows(data_root / "sf0.01", "documents")
    ]
    output_counts = alone(corpus_pipeline.keep_good_text, labelled_rows)
    assert output_counts.pop("null", 0) == output_counts.pop("empty", 0)
    assert output_counts == Counter(odd_rows.keys() - {"null", "empty"})
    assert alone(corpus_pipeline.keep_good_text) == Counter(odd_rows.keys())


def test_near_dedup_stage_keeps_one_row_per_duplicate_group(alone):
    retained_cases = [
        name.removesuffix(" again")
        for name in alone(corpus_pipeline.drop_near_duplicates).elements()
    ]
    assert sorted(retained_cases) == [
        "empty",
        "leak",
        "long",
        "repeated",
        "tied, smaller id",
    ]


def test_decontamination_stage_drops_only_contaminated_rows(alone, odd_rows):
    assert alone(corpus_pipeline.drop_contaminated) == Counter(
        odd_rows.keys() - {"leak", "leak again"}
    )


def test_mixing_stage_upsamples_small_source_and_drops_source_without_words(
    alone, odd_rows
):
    upsampled_counts = {
        name: recipe.MAX_EPOCHS for name, row in odd_rows.items() if row[2] == "web"
    }
    assert alone(corpus_pipeline.mix_sources) == {"long": 1, **upsampled_counts}


def test_sharding_stage_preserves_all_edge_case_rows(alone, odd_rows):
    assert alone(corpus_pipeline.shard) == Counter(odd_rows.keys())


def test_run_cleans_up_intermediate_tables(spark, shared, data_root):
    with new_folders(shared) as remaining_folders:
        shards = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert remaining_folders == ["sharding"]
    input_docs = {
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(data_root / "sf0.001", "documents")
    }
    assert set() < {(row.doc_id, row.text) for row in shards.collect()} < input_docs


def test_empty_corpus_returns_no_shards(spark, data_root, tmp_path):
    for table in ("labels", "benchmark"):
        shutil.copyfile(
            data_root / "sf0.001" / f"{table}.parquet", tmp_path / f"{table}.parquet"
        )
    pq.write_table(
        pq.read_table(data_root / "sf0.001" / "documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert shards.collect() == []
