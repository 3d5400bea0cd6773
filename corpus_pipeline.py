"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, whatever their names. All stages accept empty input.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from staymart.llm.decontamination import drop_contaminated, find_leaks
from staymart.llm.jaccard import drop_near_duplicates
from staymart.llm.packing import assemble_sequences, pack_pieces
from staymart.llm.pretokens import tokenizer_file
from staymart.llm.quality_rules import filter_documents
from staymart.llm.queries import PACKING_VOCABULARY, read_corpus_table
from staymart.llm.secret_scan import redact_secrets
from staymart.llm.token_ids import tokenize_and_split
from staymart.scratch import clearing_scratch, materialize_and_clean_up
from staymart.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the default quality policy, dropping null and empty texts but not duplicates."""
    return filter_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near-duplicates.

    Documents match at a Jaccard similarity of at least 0.8 on five-word shingles. Texts with no
    words never match and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except for widely copied example values. No rows are dropped.

    ``n_chars`` is recomputed for modified texts. Null texts remain null.
    """
    return redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, sequence and offset.

    A null or empty text yields one piece containing only the end token. Duplicates are packed like
    any other row.
    """
    pieces = tokenize_and_split(docs, tokenizer_file(PACKING_VOCABULARY))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_live_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in cleaning_stages:
            docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    with clearing_scratch(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
