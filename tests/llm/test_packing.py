"""Test sequence packing against the reference tokenizer, and Hilbert curve properties."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsieve.llm import queries
from cardsieve.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from cardsieve.llm.token_ids import TextEncoder, get_tokenizer_path
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    get_physical_plan,
    generate_text,
)

TOKENIZER_PATH = get_tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
LOCAL_ENCODER = TextEncoder.load(TOKENIZER_PATH)
FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'sta1é日<.",
    "<|endoftext|>",
    "'ll",
    " the",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.load(TOKENIZER_PATH)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert LOCAL_ENCODER.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_fast_path_character_classes_match_reference_tokenizer():
    characters = map(chr, [*range(0x530), *range(0x2010, 0x2028)])
    texts = [f"a{c}b {c}1{c} .{c}{c} {c}" for c in characters]
    assert LOCAL_ENCODER.merges_by_id
    assert LOCAL_ENCODER.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert TextEncoder.load(path).encode(pa.array(texts)).to_pylist() == [
        e.ids for e in expected
    ]


@pytest.mark.parametrize("dimensions, bits", [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_adjacent_documents_share_a_topic(spark, encoder):
    rng, num_topics = np.random.default_rng(0), 6
    vocabularies = rng.permutation(WORDS)[: 12 * num_topics].reshape(num_topics, -1)
    texts = [
        " ".join(rng.choice(vocabularies[n % num_topics], 150)) for n in range(300)
    ]
    pieces_df = pack_documents(documents(spark, texts), encoder, end_id=1).filter(
        "start = 0"
    )
    ordered_topics = [
        row.doc_id % num_topics
        for row in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean(np.diff(ordered_topics) == 0) > 0.9


def test_layout_is_independent_of_partitioning_and_duplicates_do_not_cause_skew(
    spark, encoder
):
    texts = [generate_text(n if n % 3 == 0 else 1, 20) for n in range(1500)]
    baseline_df, repartitioned_df = (
        pack_documents(documents(spark, texts, num_partitions), encoder, 1)
        for num_partitions in (1, 7)
    )
    assert get_physical_plan(repartitioned_df).count("Exchange") == 1
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())
    assert (
        repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )


@pytest.mark.parametrize("words, stored", [(10, 16), (11, 12), (15, 16)])
def test_last_sequence_is_padded_unless_length_is_a_power_of_two(
    spark, encoder, words, stored
):
    pieces_df = pack_documents(
        documents(spark, [" a" * words]), encoder, 70_000, sequence_length=8
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=8).collect()
    )
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert ids == [*ids_of(" a" * words), 70_000] + [9] * (stored - words - 1)
    assert [(row.doc_ids, row.offsets) for row in sequences] == [([0], [0])] * 2


def test_long_text_is_packed_without_truncation(spark, encoder):
    pieces = sorted(
        pack_documents(documents(spark, [LONG_TEXT]), encoder, end_id=1).collect()
    )
    ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert TOKENIZER.decode(ids[:-1]) == LONG_TEXT and ids[-1] == 1
