"""Reports that run each operator on a full table in a data directory, using the production parameters.

The operators return texts and spans; these reports summarise them as counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm import recipe
from pedalcover.llm.chat import format_chats, assemble_conversations
from pedalcover.llm.exact_dedup import collapse_spaces, mark_exact_duplicates
from pedalcover.llm.fill_in_middle import fill_in_middle, restore_text
from pedalcover.llm.html_extraction import extract_main_text
from pedalcover.llm.packing import tokenize_into_pieces, place_pieces
from pedalcover.llm.periodic_runs import collapse_periodic_runs
from pedalcover.llm.recipe import read_corpus_table
from pedalcover.llm.rows import text_or_empty
from pedalcover.llm.substring_dedup import remove_repeated_spans

RECORD_OVERHEAD_BYTES = 16


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words duplicated from earlier documents and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), recipe.REPEAT_WORDS
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        _count_span_words("removed_spans").alias("n_removed"),
        _words_digest("kept_text").alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good text and whether its label was held out."""
    return _predictions(
        recipe.with_quality_score(
            read_corpus_table(spark, data_dir, "documents"), data_dir
        ),
        "quality",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among those with the same whitespace-normalised text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_exact_duplicates(
        docs.withColumn("text_sha256", F.sha2(collapse_spaces(F.col("text")), 256))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate cluster."""
    marked = recipe.with_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return marked.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being toxic and whether its label was held out."""
    return _predictions(
        recipe.with_toxicity_score(
            read_corpus_table(spark, data_dir, "documents"), data_dir
        ),
        "toxic",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, along with its source's target."""
    plan = recipe.plan_corpus_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each turn as ChatML with its training span, skipping conversations that are a prefix of a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the output of `chat_turns` into one row per conversation."""
    return assemble_conversations(chat_turns(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items they match."""
    marked = recipe.with_contamination(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    return marked.select(
        "doc_id",
        "n_words",
        _count_span_words("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle into shards with equal row counts."""
    text_bytes = text_or_empty("text").cast("binary")
    return recipe.shard_corpus(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = recipe.tokenizer_file(tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, recipe.SEQUENCE_TOKENS, recipe.END_OF_DOCUMENT_ID
    )
    piece_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return place_pieces(piece_checksums, recipe.SEQUENCE_TOKENS)


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's longest periodic run, with digests of all its runs and of the collapsed text."""
    return periodic_run_report(read_corpus_table(spark, data_dir, "documents"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Build the periodic run report for the given documents. Ties for the longest run go to the first."""
    collapsed = collapse_periodic_runs(docs, recipe.RUN_WORDS, recipe.RUN_REPEATS)
    longest_run = F.expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    run_lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return collapsed.withColumn("longest", longest_run).select(
        "doc_id",
        *aliased_exprs(n_runs="bigint(size(runs))"),
        "longest.*",
        *aliased_exprs(exponent_milli="1000 * longest.length div longest.period"),
        *aliased_exprs(runs_sha256=f"sha2(array_join({run_lines_sql}, ''), 256)"),
        _words_digest("collapsed_text").alias("collapsed_sha256"),
    )


def infill_transformation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle form and split points, with digests of the output and restored text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    transformed = fill_in_middle(
        docs,
        recipe.INFILL_PERCENT,
        recipe.SUFFIX_FIRST_PERCENT,
        seed=recipe.INFILL_SEED,
    )
    return transformed.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("fim_text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _words_digest(text: str) -> Column:
    return F.sha2(F.trim(collapse_spaces(F.col(text))), 256)


def _predictions(scored: DataFrame, label: str) -> DataFrame:
    predicted = (F.col("score") >= recipe.SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        recipe.is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _count_span_words(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
