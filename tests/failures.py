"""Fault injection helpers for testing the state that failed jobs leave behind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURE_MESSAGE = "made-up failure"


def inject_task_failure(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Return ``df`` modified so that a task fails when it evaluates ``column`` for a row matching ``condition``."""
    return df.withColumn(
        column,
        F.when(condition, F.raise_error(FAILURE_MESSAGE)).otherwise(F.col(column)),
    )


def inject_call_failures(monkeypatch, target, name: str, *call_numbers: int) -> list:
    """Patch ``target.name`` to raise on the given calls (1-based). Return a list that records each call's args."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) in call_numbers:
            raise RuntimeError(FAILURE_MESSAGE)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls
