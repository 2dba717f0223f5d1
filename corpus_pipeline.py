"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. In every stage, null text is
treated as empty, long text is never truncated, null ids sort last, and empty input yields empty
output. Duplicate rows are treated identically, except that the exact and near deduplication stages
keep only one of them.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from transfermart.llm import (
    exact_dedup,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
)
from transfermart.llm.corpus import pin, pin_result, read_documents
from transfermart.llm.queries import training_pieces
from transfermart.llm.resuming import run_stages
from transfermart.session import build_session
from transfermart.storage.scratch import Scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule or come from a rejected host. Null text is too short."""
    return quality_rules.filter_by_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return exact_dedup.deduplicate_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash cluster, keeping one row with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings seen in earlier documents, drop emptied texts, and update ``n_chars``."""
    deduped_df = substring_dedup.deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's tokens and sequence position, ready for `packing.assemble_sequences`."""
    return packing.pack(training_pieces(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in filter_stages:
            docs = pin(stage(spark, docs, sf_dir), scratch, replacing=docs)
        return pin_result(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Save each stage's output, resuming after the last completed stage, and print row counts."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="shared folder for the stages' results"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    for stage_name, stage_dir in run_stages(
        spark, STAGES, args.source, args.output
    ).items():
        print(stage_name, spark.read.parquet(stage_dir).count(), stage_dir, sep="\t")


if __name__ == "__main__":
    main()
