"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All
stages except the last preserve their input columns, regardless of column names. Every stage handles
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from weirlake.llm.cluster import checkpoint
from weirlake.llm.decontamination import drop_contaminated
from weirlake.llm.documents import read_corpus_table
from weirlake.llm.language_id import filter_by_language_score, fit_language_profiles
from weirlake.llm.packing import assemble_sequences
from weirlake.llm.pii import pseudonymize
from weirlake.llm.queries import (
    read_benchmark_items,
    get_surrogate_secret,
    build_training_pieces,
)
from weirlake.llm.simhash import drop_near_duplicates
from weirlake.storage.scratch import discard, short_lived_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the labelled languages.

    Drops null texts and texts without letters. Rows are not filtered on a null ``lang`` or
    ``doc_id``, and duplicates are preserved. If no document is labelled, the result is empty.
    """
    return filter_by_language_score(docs, fit_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Drops rows with a null ID.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Nulls and duplicate rows are preserved."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def replace_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No rows are dropped."""
    pseudonymized_df = pseudonymize(docs, get_surrogate_secret(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    A null or empty text yields a single EOS token. Rows with a null ID are dropped, and the rest
    are deduplicated by ID.
    """
    return build_training_pieces(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_details),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet.

    Once a stage's output is written, its scratch tables and the previous checkpoint are released.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        with short_lived_scratch():
            previous_docs, docs = docs, checkpoint(
                stage(spark, docs, sf_dir), lasting=True
            )
        discard(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
