"""Test batched Viterbi encoding and token ID decoding against the SentencePiece library."""

import random
from itertools import product
from struct import pack

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardsieve.llm import queries
from cardsieve.llm.piece_codec import (
    decode_ids,
    decode_pieces,
    encode_pieces,
    encode_texts,
)
from cardsieve.llm.piece_model import PieceModel
from cardsieve.llm.token_ids import get_tokenizer_path
from cardsieve.llm.viterbi import Segmenter
from tests.llm.support import LONG_TEXT, documents

MODEL_PATH = get_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
SEGMENTER = Segmenter(PieceModel.load(MODEL_PATH))
FRAGMENTS = [*" \n\taeinst=-.1é日😀▁", " " * 7, "the", "ing", "====", "<s>"]


def write_unigram_model(path, pieces):
    """Write a unigram model with the given ``(text, score, type)`` pieces and default settings."""
    entries = (
        b"\x0a%c%b\x15%b\x18%c"
        % (len(text_bytes := text.encode()), text_bytes, pack("<f", score), piece_type)
        for text, score, piece_type in [("<unk>", 0, 2), *pieces]
    )
    path.write_bytes(b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries))
    return str(path)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_matches_sentencepiece_bpe(texts):
    assert encode_texts(pa.array(texts), SEGMENTER).to_pylist() == list(
        map(REFERENCE_PROCESSOR.encode, texts)
    )


def test_random_piece_sequences_encode_and_decode_like_sentencepiece():
    rng = random.Random(0)
    id_sequences = [
        [rng.randrange(3), *rng.choices(range(259, 32_000), k=12)] for _ in range(3000)
    ]
    texts = decode_ids(pa.array(id_sequences), SEGMENTER.model)
    assert texts.to_pylist() == REFERENCE_PROCESSOR.decode(id_sequences)
    assert encode_texts(texts, SEGMENTER).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts.to_pylist()
    )


def test_unigram_best_path_and_tie_breaking_match_sentencepiece(tmp_path):
    rng = random.Random(1)
    stems = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abc", repeat=size)
    ]
    vocab = [
        "▁",
        *"abc",
        *rng.sample(stems, 50),
        *("▁" + s for s in rng.sample(stems, 20)),
    ]
    path = write_unigram_model(
        tmp_path / "m", [(t, -rng.randint(2, 9) / 2, 1) for t in vocab]
    )
    reference = SentencePieceProcessor(model_file=path)
    model = PieceModel.load(path)
    samples = [
        "".join(rng.choices("aaabbbccc xy", k=rng.randrange(40))) for _ in range(2000)
    ]
    ids = encode_texts(pa.array(samples), Segmenter(model))
    assert ids.to_pylist() == reference.encode(samples)
    assert decode_ids(ids, model).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="not a plain"):
        PieceModel.load(
            write_unigram_model(tmp_path / "m", [("a", -1, 1), ("<tag>", 0, 4)])
        )


def test_decodes_null_empty_control_invalid_and_byte_ids():
    id_sequences = [
        None,
        [],
        [1, 2],
        [None],
        [-5],
        [32_000],
        [3 + 0xFF],
        [3 + 0xC3, 3 + 0xA9],
    ]
    texts = decode_ids(
        pa.array(id_sequences, pa.list_(pa.int32())), SEGMENTER.model
    ).to_pylist()
    assert texts == ["", "", "", " ⁇ ", " ⁇ ", " ⁇ ", "\ufffd", "é"]


def test_long_text_and_long_word_round_trip(spark):
    model = PieceModel.load(MODEL_PATH)
    texts = [LONG_TEXT, "ab" * 10_000]
    rows = sorted(
        decode_pieces(encode_pieces(documents(spark, texts), model), model).collect()
    )
    assert [row.text for row in rows] == texts
    assert rows[1].ids == REFERENCE_PROCESSOR.encode(texts[1])
