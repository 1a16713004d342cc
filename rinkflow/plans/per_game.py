"""Per-game user functions on pandas frames.

For analyses that need a whole game at once in Python (a custom model fitted
per game, say), ``per_game`` hands each game's rows to ``fn`` as one pandas
DataFrame through Arrow and collects the frames it returns. The built-in jobs
do not use it: their per-game work is expressed with group-bys and windows.
A game is bounded (one document's plays), so one group fits in a task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def per_game(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: StructType | str, key: str = "game_id") -> DataFrame:
    """Apply ``fn`` to the rows of each game; ``schema`` is what it returns."""
    return df.groupBy(key).applyInPandas(fn, schema)
