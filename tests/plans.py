"""Recording the plan of every write and fetch, since most work happens before the last one."""

import re
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparison import physical_plan

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)

ACTIONS = {
    DataFrameWriter: ["parquet", "text"],
    DataFrame: ["collect", "count", "toArrow"],
}

_recording = ContextVar("recording", default=None)


@contextmanager
def recorded_plans():
    """A list that gains the physical plan of each action that this thread takes in the block."""
    _instrument_actions()
    token = _recording.set(plans := [])
    try:
        yield plans
    finally:
        _recording.reset(token)


def count_operators(plans, step):
    """How often a kind of step, such as ``Exchange`` or ``Scan text``, occurs in some plans."""
    return sum(
        len(re.findall(rf"^\(\d+\) {step}", plan, re.MULTILINE)) for plan in plans
    )


def get_shuffle_columns(plans):
    """The set of column names that each shuffle of some plans moves."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@cache
def _instrument_actions():
    def watched(action):
        def record_and_act(target, *arguments, **options):
            if (plans := _recording.get()) is not None:
                plans.append(
                    physical_plan(
                        target if isinstance(target, DataFrame) else target._df
                    )
                )
            return action(target, *arguments, **options)

        return record_and_act

    for owner, names in ACTIONS.items():
        for name in names:
            setattr(owner, name, watched(getattr(owner, name)))
