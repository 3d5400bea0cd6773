"""Queries that run each corpus operator on full tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from staymart.llm import quality_rules
from staymart.llm.decontamination import find_leaks, flag_contaminated
from staymart.llm.html_extraction import extract_main_text
from staymart.llm.jaccard import jaccard_groups
from staymart.llm.lm_scoring import cross_entropy_difference
from staymart.llm.packing import pack_pieces
from staymart.llm.pretokens import tokenizer_file
from staymart.llm.quality_classifier import score_quality, train_classifier
from staymart.llm.token_counts import count_tokens
from staymart.llm.token_ids import tokenize_and_split
from staymart.scratch import materialize

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against high-quality, non-toxic documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    target_labels = labels.filter((col("quality") == 1) & (col("toxic") == 0))
    return cross_entropy_difference(_documents(spark, data_dir), target_labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    groups = jaccard_groups(_documents(spark, data_dir), words=4, similarity=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 4,096-token context window."""
    return count_tokens(
        _documents(spark, data_dir), tokenizer_file(COUNTING_MODEL)
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality ledger and apply the standard policy to each document."""
    ledger = materialize(quality_rules.build_ledger(_documents(spark, data_dir)))
    base_failed = quality_rules.BASE.failures(col("failure_bits")) != 0
    return quality_rules.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "policy", "failure_bits", "failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each policy would retain with one rule added or removed."""
    return quality_rules.ablate_rules(
        quality_rules.build_ledger(_documents(spark, data_dir))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained with 20% of the labels held out."""
    docs = _documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    scored = score_quality(
        docs, train_classifier(docs, labels.filter(~held_out)), threshold=0.3
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item and report the strongest match for each."""
    docs = _documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, leaks).drop("text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = tokenize_and_split(
        _documents(spark, data_dir), tokenizer_file(PACKING_VOCABULARY)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
