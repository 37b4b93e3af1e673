import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    connect_duckdb,
    make_edge_case_texts,
    make_dirty_documents,
)
from tests.support import make_df
from weirlake.llm.complements import best_fit_decreasing, plan_patterns
from weirlake.llm.packing import assemble_sequences, pack_pieces
from weirlake.llm.queries import TOKENIZER_FILE, packed_documents
from weirlake.llm.tokenizing import TOKEN_DTYPE, TextEncoder, tokenize_into_pieces

pytestmark = pytest.mark.usefixtures("side_by_side")


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_reference_chunks(texts, capacity):
    """Return each chunk's token IDs as bytes, keyed by (doc ID, chunk index, start offset)."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    chunks = {}
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunks[doc_id, chunk_index, start] = token_ids[
                start : start + capacity
            ].tobytes()
    return chunks


def assemble_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_every_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for length_counts, num_sequences in plan_patterns(histogram, 60):
        assert num_sequences > 0 and 0 < sum(length_counts.elements()) <= 60
        assigned_counts.update(
            {length: count * num_sequences for length, count in length_counts.items()}
        )
    assert assigned_counts == histogram


def test_exact_complements_beat_best_fit_on_its_worst_case():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing(histogram, 100)) == 11
    )
    assert sum(pattern.sequences for pattern in plan_patterns(histogram, 100)) == 9


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name):
    texts = [text or "" for text in make_edge_case_texts()] + [
        "it 's İ. é, 's. a'! a<|endoftext|>b ́e  "
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(tokenizer)
    for batch in (texts[:3], texts[:20], texts):
        token_ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_sequence_count_is_within_one_of_lower_bound(spark, corpus):
    rows = packed_documents(spark, corpus).collect()
    texts = connect_duckdb(corpus).sql("SELECT doc_id, text FROM documents").fetchall()
    expected = {
        (*key, zlib.crc32(token_bytes))
        for key, token_bytes in build_reference_chunks(texts, 2048).items()
    }
    assert {
        (row.doc_id, row.piece, row.start, row.ids_crc32) for row in rows
    } == expected
    assert (
        len(assemble_contiguous_sequences(rows, 2048))
        < sum(row.length for row in rows) / 2048 + 2
    )


def test_dirty_documents_round_trip_through_packing(vast):
    texts = [*make_edge_case_texts(), "long " * 6399]
    chunks_df = tokenize_into_pieces(
        make_dirty_documents(make_documents_df(vast, texts)),
        get_tokenizer_path(),
        64,
        end_id=0,
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'mine' AS rank", "'mine' AS offset"), 64
    )
    rows = packed_df.collect()
    actual = sorted(((row.doc_id, row.piece, row.start), row.ids) for row in rows)
    assert actual == sorted(build_reference_chunks(enumerate(texts), 64).items())
    assert {row.rank for row in rows} == {"mine"}
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in assemble_contiguous_sequences(rows, 64).items()
    }


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            make_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 8
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert packed_documents(spark, empty_corpus).collect() == []
