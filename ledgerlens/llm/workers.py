"""What the operators share at run time: large models held by a Python worker, and tables written between steps."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import DataFrame

from ledgerlens.session import checkpoint_dir

Model = TypeVar("Model")
_held: dict[Hashable, object] = {}


def free_models() -> None:
    """Free this worker's model; stages that need none call this, as they may follow one that did."""
    if _held:
        _held.clear()
        gc.collect()


def held_model(name: Hashable, build: Callable[[], Model]) -> Model:
    """This worker's model of that name, built at its first use.

    Spark reuses a worker for many tasks and stages. One model is held at a
    time, so the memory of earlier stages is free for the next.
    """
    if name not in _held:
        free_models()
        _held[name] = build()
    return _held[name]


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back: compressed, and of known size."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
