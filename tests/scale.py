"""Lower thresholds so that small test inputs exercise the code paths for large, skewed data."""

from contextlib import contextmanager

import pytest

LOW_THRESHOLDS = {
    "kithstars.operators.hot_keys.HOT_KEY_ROWS": 12,
    "kithstars.operators.hot_keys.HOT_KEY_SAMPLE": 1.0,
    "kithstars.operators.joins.TILE_ROWS": 6,
    "kithstars.operators.hubs.HUB_MEETINGS": 200,
    "kithstars.operators.cooccurrence.SEED_ITEMS": 6,
    "kithstars.operators.cooccurrence.SPARE_PLACES": 4,
    "kithstars.operators.packed_lists.MAX_PACKED_IDS": 9,
    "kithstars.operators.tallies.MAX_MEETINGS": 40,
    "kithstars.operators.tallies.MAX_MARKED": 12,
    "kithstars.operators.messages.BLOCK_EDGES": 5,
    "kithstars.operators.substrings.MAX_INLINE_NEEDLES": 2,
    "kithstars.graph.similarity.SLICE_FRIENDS": 8,
    "kithstars.models.recommender.RUN_LENGTH": 7,
}


@contextmanager
def as_if_huge(spark):
    """Temporarily apply the low thresholds and disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            for name, value in LOW_THRESHOLDS.items():
                patch.setattr(name, value)
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
