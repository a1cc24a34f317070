"""Capture the query plans that checkpointing truncates from a result's lineage."""

from contextlib import contextmanager

import pytest

from tests.test_scale import get_executed_plan


@contextmanager
def checkpointed_plans(spark):
    """Yield a list that collects the executed plan of each DataFrame checkpointed in the block."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
        yield plans
