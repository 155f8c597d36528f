"""Helpers for user pair requests, given as ``(request_id, user_1, user_2)`` rows.

Pairs are canonicalized and deduplicated, so each is computed once regardless of user order.
"""

from pyspark.sql import DataFrame

from kithstars.functions.lists import PAIR_COLUMNS, canonical_pair
from kithstars.operators.hot_keys import HotKeys
from kithstars.operators.joins import semi_join
from kithstars.operators.pairs import find_hot_users


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, user_a, user_b)`` for requests with two distinct users."""
    valid_requests = requests.filter("user_1 != user_2")
    return valid_requests.select("request_id", *canonical_pair("user_1", "user_2"))


def get_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct ``(user_a, user_b)`` pairs from the valid requests."""
    return filter_valid_requests(requests).select(*PAIR_COLUMNS).distinct()


def filter_requested_users(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` appears in any request."""
    requested_users = requests.selectExpr("explode(array(user_1, user_2)) AS user_id")
    return semi_join(df, requested_users, "user_id")


def find_hot_requested_users(requests: DataFrame) -> HotKeys:
    """Find hot keys across both user columns of the requests."""
    return find_hot_users(requests, "user_1", "user_2")
