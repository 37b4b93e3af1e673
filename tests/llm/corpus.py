"""Small text tables covering edge cases. All texts and URLs are synthetic test data."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

BENCHMARK_QUESTION = (
    "which river runs through the old town of Quillbrook before it meets the sea"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "12 34 !? ́",
    "ÉCOLE école İstanbul ΟΔΟΣ 😀 no break line end unit\x1fseparator nul\x00byte",
    "  leading and trailing  \n\n  leading and trailing  \n \n \nleading and trailing\r\n",
    "a | b # c * d $ e % f & g < h > i j k",
    "echo " * 90,
    f"Tonight: {BENCHMARK_QUESTION.upper()}?",
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://EXAMPLE.org/es/",
    "https://a.b.example.org/en/12?x=/es/#/de/",
    "https://badexample.org/es/1",
    "https://example.org./es/",
    "https://example.org:8080/es/",
    "https://example.org/ES/",
    "https://org/",
    "http://x.com?/fr/",
    "http://É.com/de/://y.org/",
    "http://.com/fr/a\nb",
    *["https://hot.example.com/fr/1"] * 200,
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row rank count words names digest leaks entities score kept length key _".split()
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_edge_case_texts():
    """Return edge cases plus texts with shared passages, near duplicates and many exact duplicates."""
    rng = random.Random(7)
    vocabulary = [
        prefix + suffix for prefix in ("ka", "Lo", "mi", "the") for suffix in "abcdefgh"
    ]

    def generate_text(length):
        return " ".join(rng.choices(vocabulary, range(32, 0, -1), k=length))

    passages = [generate_text(length) for length in (19, 20, 21, 45, 170)]
    overlapping_texts = [
        f"{generate_text(n % 7)} {passages[n % 5]}\n{generate_text(n)}"
        for n in range(20)
    ]
    return EDGE_CASE_TEXTS + overlapping_texts + [passages[3]] * 15


def make_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def make_dirty_documents(docs):
    """Duplicate every row, then add a null-ID row and columns that collide with internal names."""
    null_id_df = docs.limit(1).withColumn("doc_id", lit(None))
    return (
        docs.union(docs)
        .union(null_id_df)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )


def write_edge_case_corpus(output_dir, rows=None):
    texts = make_edge_case_texts()
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": [None if i % 9 == 4 else "xx" for i in range(len(texts))],
            "source": [None if i % 5 else "web" for i in range(len(texts))],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "pages": {"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS},
        "benchmark": {
            "item_id": [1, 1, 2, None],
            "text": [BENCHMARK_QUESTION, BENCHMARK_QUESTION, None, "one"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns)[:rows], output_dir / f"{name}.parquet")
    return str(output_dir)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection
