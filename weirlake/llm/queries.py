"""Queries that run the operators with production settings on full tables in a dataset directory."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lower, lpad, size

from weirlake.llm.decontamination import find_leaks
from weirlake.llm.divergence import evaluate_quality, build_language_references
from weirlake.llm.documents import assign_fold, read_corpus_table
from weirlake.llm.language_id import identify_languages, fit_language_profiles
from weirlake.llm.language_model import TrigramModel
from weirlake.llm.packing import pack_pieces
from weirlake.llm.pii import replace_personal_data
from weirlake.llm.simhash import find_near_duplicate_groups
from weirlake.llm.substrings import remove_repeated_spans
from weirlake.llm.tokenizing import tokenize_into_pieces
from weirlake.llm.urls import apply_url_rules
from weirlake.reporting import create_report_df
from weirlake.storage.scratch import job_folder

SURROGATE_SECRET_CONF = "spark.weirlake.llm.surrogateSecret"

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0

# URL allow/block rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality from count statistics and divergence from the nearest language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs.select("doc_id", "text"), build_language_references(docs)
    ).drop("text")


def document_log_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold(10) == 0
    model = TrigramModel(spark, job_folder(spark, output_dir, "trigram_model"))
    scores = model.fit_and_score(docs, ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, with a checksum of each piece's token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_training_pieces(docs, tokenizer_dir).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold(4) == 2
    profiles = fit_language_profiles(docs.where(~is_held_out))
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_languages(texts, profiles).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier; return word counts and a hash of the rest."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    return deduplicated.selectExpr(
        "*",
        r"btrim(regexp_replace(coalesce(text, ''), r'\s\s+|[\t-\r]', ' '), ' ') AS kept",
        "aggregate(removed, 0L, (words, span) -> words + span.end - span.start) AS n_removed",
    ).selectExpr(
        "doc_id",
        """n_removed + if(kept = '', 0, 1 + octet_length(kept) - octet_length(replace(kept, ' ')))
           AS n_words""",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
        "longest_repeat",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in at most two bits."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = create_report_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(spark.read.parquet(f"{data_dir}/pages.parquet"), rules).drop(
        "url"
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(docs, get_surrogate_secret(spark))
    return pseudonymized.select(
        "doc_id", "text", size("entities").alias("n_entities"), "entities"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the items it contains."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = find_leaks(docs, read_benchmark_items(spark, data_dir))
    return annotated.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or a publicly known default for trial runs."""
    if secret := spark.conf.get(SURROGATE_SECRET_CONF, None):
        return secret
    logging.getLogger(__name__).warning(
        "%s is not set: surrogates use a public key", SURROGATE_SECRET_CONF
    )
    return "trial run"
