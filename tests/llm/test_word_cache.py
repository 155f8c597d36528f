"""Test that the word cache matches uncached encoding regardless of cache size."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kithstars.llm.arrays import lengths_to_offsets
from kithstars.llm.word_cache import ID_TYPE, WordCache

BEGINNINGS = st.sampled_from(["", "x" * 22])
WORDS = st.lists(st.builds(str.__add__, BEGINNINGS, st.text("ab\0é", max_size=11)))


def spell(words):
    code_points = [[ord(char) for char in word if char != "x"] for word in words]
    return np.array(sum(code_points, []), ID_TYPE), lengths_to_offsets(
        [len(ids) for ids in code_points]
    )


@settings(deadline=None)
@given(st.lists(WORDS, max_size=4), st.sampled_from([1, 6]))
def test_cached_ids_match_uncached_ids(batches, slot_bits):
    cache = WordCache(spell, words_at_once=3, slot_bits=slot_bits)
    for words in batches * 2:
        assert all(
            map(np.array_equal, cache.encode(pa.array(words, "utf8")), spell(words))
        )


def test_each_word_is_encoded_once():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or spell(words), words_at_once=9
    )
    for words in (["a", "b", "a"], ["b", "c"]):
        cache.encode(pa.array(words))
    assert cache_misses == ["a", "b", "c"]
