"""Test word hashing, hash index lookups and serialization of records into shuffle blocks."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cardsieve.llm.buckets import partition_records, make_records, unpack_blocks
from cardsieve.llm.hashed import HashIndex, factorize
from cardsieve.llm.text import hash_words, mix

RECORD_DTYPE = np.dtype(
    [("key", "u8"), ("row", "i8"), ("level", "i2"), ("value", "f8")]
)


def partition_into_blocks(records, num_buckets):
    return list(
        zip(
            *pa.table(partition_records(records, records["key"], num_buckets))
            .to_pydict()
            .values()
        )
    )


def test_blocks_round_trip_records_for_any_value_range():
    ranges = [
        [],
        [7],
        [-3, 200],
        [0, 70_000],
        [2**40, 2**40 + 9],
        [-(2**63), 0, 2**63 - 1],
    ]
    batches = [np.array(ids * 5, np.int64) for ids in ranges]
    batches = [
        make_records(RECORD_DTYPE, key=mix(ids), row=ids, level=ids, value=ids / 3)
        for ids in batches
    ]
    actual = unpack_blocks(
        [block for records in batches for block in partition_into_blocks(records, 300)],
        RECORD_DTYPE,
    )
    assert sorted(actual.tolist()) == sorted(np.concatenate(batches).tolist())


@pytest.mark.parametrize("size", [0, 1, 50_000])
@pytest.mark.parametrize("scramble", [mix, np.uint64], ids=["spread", "clashing"])
def test_hash_index_and_factorize_are_exact(size, scramble):
    keys = scramble(np.arange(size))
    lookup_keys = scramble(
        np.random.default_rng(0).integers(0, 2 * size + 2, 3 * size + 5)
    )
    assert np.array_equal(
        HashIndex(keys).get_indexer(lookup_keys),
        pd.Index(keys).get_indexer(lookup_keys),
    )
    for values in keys, lookup_keys:
        codes, uniques = factorize(values)
        assert np.array_equal(uniques[codes], values)
        assert len(uniques) == len(set(values))


def test_word_hashes_match_only_for_equal_words():
    # Synthetic edge-case texts for this test.
    runs = " ".join(
        "x" * size + suffix for size in range(80) for suffix in ("", "y", "\0", "é")
    )
    texts = [
        "left out",
        "ab",
        "cd",
        "",
        " \t",
        "abcd\vab\x1c\x08 \x0e\xa0\r\n\f",
        runs,
        runs,
        "",
    ]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]]
    hashes, word_counts = hash_words(pa.array(texts)[1:])
    assert word_counts.tolist() == list(map(len, words))
    words = [word for text_words in words for word in text_words]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    assert hash_words(pa.array(["", ""]))[1].tolist() == [0, 0]
