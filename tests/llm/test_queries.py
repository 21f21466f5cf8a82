"""Validate reports on the sample tables against reference SQL, held-out labels and source HTML."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from pedalcover.llm import queries, recipe, sql
from tests.building import read_table_rows
from tests.comparing import assert_same_rows

EXACT_QUERIES = [
    "substring_dedup",
    "exact_dedup",
    "benchmark_decontamination",
    "periodic_runs",
    "infill_transformation",
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    """Run the reports concurrently, repeatedly unregistering shuffle map outputs to simulate executor loss."""
    names = [
        *EXACT_QUERIES,
        "html_extraction",
        "source_mixing",
        "chat_formatting",
        "sharding",
        "simhash_near_dedup",
    ]
    names += ["sequence_packing"]
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def run_query(name):
        return getattr(queries, name)(spark, str(data_dir)).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {name: pool.submit(run_query, name) for name in names}
        while wait(futures.values(), timeout=3).not_done:
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
    return futures


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_report_matches_sql(reports, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).to_table(table)
    expected = connection.sql(sql.load_sql(name))
    rows = reports[name].result()
    assert list(rows[0].asDict()) == expected.columns
    assert_same_rows(rows, expected.fetchall())


def test_exact_duplicates_share_fingerprint_and_component(reports):
    simhash_by_id = {row.doc_id: row for row in reports["simhash_near_dedup"].result()}
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) and row.component_id <= n
        for n, row in simhash_by_id.items()
    )
    assert all(
        simhash_by_id[row.doc_id][1:] == simhash_by_id[row.keep_id][1:]
        for row in reports["exact_dedup"].result()
    )


def test_html_extraction_returns_article_text_blocks(reports, data_dir):
    def extract_article(page):
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL).group(1)
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", markup)
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        reports["html_extraction"].result(),
        map(extract_article, read_table_rows(data_dir, "pages")),
    )


def test_source_mixing_meets_budget(reports):
    rows = reports["source_mixing"].result()
    assert all(
        row.taken in (0, row.size, 2 * row.size) and row.target <= 2 * row.source_size
        for row in rows
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.03
    )


def test_chat_formatting_renders_every_turn(reports, data_dir):
    rendered = "".join(row.text for row in reports["chat_formatting"].result())
    turns = read_table_rows(data_dir, "conversations")
    assert all(
        f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n" in rendered
        for turn in turns
    )


def test_shards_contain_each_document_exactly_once(reports, data_dir):
    rows = reports["sharding"].result()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(data_dir, "documents")
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()],
    )
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (n % 40, n // 40) for n in range(len(texts))
    )


def test_packing_includes_each_token_exactly_once_with_little_padding(
    reports, data_dir
):
    tokenizer = Tokenizer.from_file(recipe.tokenizer_file())
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        expected += [
            (doc["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    rows = reports["sequence_packing"].result()
    assert_same_rows([row[:5] for row in rows], expected)
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id] <= 1024 - row.length
        token_counts[row.sequence_id] += row.length
    assert token_counts.total() > 0.95 * 1024 * len(token_counts)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_classifier, "quality", 5, 0),
        (queries.toxicity_classifier, "toxic", 4, 2),
    ],
)
def test_classifiers_have_high_held_out_recall_for_both_classes(
    spark, data_root, query, label, folds, fold
):
    rows = query(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    ground_truth = {
        label_row["doc_id"]: label_row[label]
        for label_row in read_table_rows(data_root / "sf0.1", "labels")
    }
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and ground_truth.get(row.doc_id) == value
        ]
        assert predictions.count(value) > 0.9 * len(predictions)
