"""Encode texts to SentencePiece ids and decode them again, without a shuffle.

Each batch is split into words at boundaries that no piece can span. Only the distinct words are
segmented, by :mod:`cardsieve.llm.viterbi`, and their ids are then gathered for all occurrences.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.piece_model import NO_PIECE, PieceType, PieceModel
from cardsieve.llm.text import (
    Columns,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_binary_array,
    concat_lists,
    map_slices,
    sanitize_text,
)
from cardsieve.llm.viterbi import Segmenter

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
# Decoding uses two bytes that never occur in valid UTF-8: one is a sentinel for the space marker,
# and the other replaces literal occurrences of that sentinel.
_MARK, _NOT_THE_MARK = b"\xff", b"\xfe"
_CHARACTERS_PER_BATCH = 1 << 18


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``text`` with token ``ids`` that match SentencePiece's own output.

    Texts are never truncated, and null or empty text produces no ids. Ties between unigram paths
    go to the path ending in the longer piece. Other columns pass through, including nulls, but an
    existing ``ids`` column is replaced. Duplicate rows are kept, and empty input produces no rows.
    """
    input_df = documents.drop("ids").withColumn("text", sanitize_text())
    template_df = input_df.drop("text").withColumn(
        "ids", F.lit(None).cast("array<int>")
    )
    return _transform_column(
        input_df, "text", template_df, partial(encode_texts, segmenter=Segmenter(model))
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Null arrays, empty arrays and control pieces decode to empty text. A null or out-of-vocabulary
    id decodes to the unknown piece, and invalid UTF-8 to U+FFFD. As in SentencePiece,
    normalisation is lossy: a literal "▁" is decoded as a space.
    """
    input_df = encoded.drop("text")
    template_df = input_df.withColumn("text", F.lit(None).cast("string"))
    return _transform_column(
        input_df, "ids", template_df, partial(decode_ids, model=model)
    )


def encode_texts(texts: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    """Encode each text in a batch to a list of token ids."""
    model = segmenter.model
    normalised = [model.normalise(text) for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
    text_offsets = lengths_to_offsets([len(text) for text in normalised])
    word_starts = np.ones(len(code_points) + 1, bool)
    word_starts[1:-1] = ~model.may_join(code_points)
    word_starts[text_offsets] = True
    word_starts = np.flatnonzero(word_starts)
    words = to_binary_array(code_points, word_starts).dictionary_encode()
    ids = _encode_words(words.dictionary, segmenter).take(words.indices)
    ids = concat_lists(ids, np.searchsorted(word_starts, text_offsets))
    return ids if model.byte_ids else _collapse_unknown_runs(ids, model.unknown_id)


def decode_ids(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode each list of token ids to text."""
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.pieces)), ids, model.unknown_id)
    data, offsets = get_bytes_and_offsets(_get_surface_forms(model).take(ids))
    texts = to_binary_array(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    ).to_pylist()
    if model.trims_spaces:
        texts = (text.lstrip(_MARK) for text in texts)
    elif model.adds_space:
        texts = (text.removeprefix(_MARK) for text in texts)
    return pa.array(
        [t.replace(_MARK, b" ").decode(errors="replace") for t in texts], pa.string()
    )


def _transform_column(
    df: DataFrame,
    input_col: str,
    template_df: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Apply ``kernel`` to ``input_col`` to fill the last column of ``template_df``'s schema."""
    # Alias columns by position, because mapInArrow cannot handle names that contain a dot.
    aliases = {name: f"column_{i}" for i, name in enumerate(df.columns)}
    *passthrough_cols, output_col = template_df.columns

    def transform_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        columns = {name: batch[aliases[name]] for name in passthrough_cols}
        yield columns | {output_col: kernel(batch[aliases[input_col]])}

    return map_slices(
        df.toDF(*aliases.values()),
        transform_batch,
        template_df.schema,
        aliases[input_col],
    )


def _encode_words(words: pa.BinaryArray, segmenter: Segmenter) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(words)
    code_points = data.view("<u4")
    offsets = offsets // 4
    lengths = np.diff(offsets)
    piece_ids = np.full(len(code_points), NO_PIECE)
    for length in np.unique(lengths):
        word_starts = offsets[:-1][lengths == length]
        batch_size = max(_CHARACTERS_PER_BATCH // length, 1)
        for batch_start in range(0, len(word_starts), batch_size):
            char_idx = word_starts[
                batch_start : batch_start + batch_size, None
            ] + np.arange(length)
            piece_ids[char_idx] = segmenter.segment(code_points[char_idx])

    # With byte fallback, mark an unknown character as ~code_point, then expand it to byte pieces.
    model = segmenter.model
    ends = np.flatnonzero(piece_ids != NO_PIECE)
    use_byte_fallback = (piece_ids[ends] == model.unknown_id) & bool(model.byte_ids)
    symbol_idx, symbols = pd.factorize(
        np.where(use_byte_fallback, ~code_points[ends].astype(int), piece_ids[ends])
    )
    symbol_ids = [
        (
            [symbol]
            if symbol >= 0
            else [model.byte_ids[byte] for byte in chr(~symbol).encode()]
        )
        for symbol in symbols.tolist()
    ]
    ids = pa.array(symbol_ids, pa.list_(pa.int32())).take(symbol_idx)
    return concat_lists(ids, np.searchsorted(ends, offsets))


def _collapse_unknown_runs(id_lists: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids within each list into a single unknown id."""
    ids = id_lists.flatten().to_numpy()
    row_idx = pc.list_parent_indices(id_lists).to_numpy()
    keep = np.ones(len(ids), bool)
    keep[1:] = (
        (ids[1:] != unknown_id)
        | (ids[:-1] != unknown_id)
        | (row_idx[1:] != row_idx[:-1])
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(keep)[id_lists.offsets.to_numpy()], ids[keep]
    )


def _get_surface_forms(model: PieceModel) -> pa.BinaryArray:
    surface_forms = [
        (
            piece.encode().replace(SPACE_MARK.encode(), _MARK)
            if kind == PieceType.NORMAL
            else b""
        )
        for piece, kind in zip(model.pieces, model.kinds)
    ]
    surface_forms[model.unknown_id] = UNKNOWN_TEXT.encode()
    for byte, piece_id in model.byte_ids.items():
        surface_forms[piece_id] = bytes([byte]).replace(_MARK, _NOT_THE_MARK)
    return pa.array(surface_forms, pa.binary())
