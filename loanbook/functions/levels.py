"""Many derived columns in few projections."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame


class Levels:
    """Collects derived columns and adds them with one projection per level of dependency.

    Rules add columns through ``withColumn`` and ``withColumns``, as to a DataFrame. A column
    lands one level above the highest that its expression names. A chain of a hundred rules
    so takes as many projections as its longest dependency, and not a hundred, each of
    which Spark would analyse with all columns.
    """

    def __init__(self, df: DataFrame) -> None:
        self._df = df
        self._start()

    def _start(self) -> None:
        self.columns = self._df.columns
        self._levels: list[dict[str, Column]] = []
        self._level_of: dict[str, int] = {}
        self._named: set[str] = set()

    def withColumns(self, columns: dict[str, Column]) -> Levels:
        # A column that is replaced, or was read before it is first defined, ends what was collected.
        if any(name in self._level_of or name in self._named for name in columns):
            self._df = self.frame()
            self._start()
        placed = {}
        for name, column in columns.items():
            words = set(re.findall(r"\w+", str(column)))
            placed[name] = 1 + max((self._level_of[word] for word in words & self._level_of.keys()), default=-1)
            self._named |= words & set(self.columns)
        for name, level in placed.items():
            self._levels += [{} for _ in range(level + 1 - len(self._levels))]
            self._levels[level][name] = columns[name]
            self._level_of[name] = level
        self.columns = self.columns + [name for name in columns if name not in self.columns]
        return self

    def withColumn(self, name: str, column: Column) -> Levels:
        return self.withColumns({name: column})

    def frame(self) -> DataFrame:
        """The table with all columns collected so far."""
        df = self._df
        for level in self._levels:
            df = df.withColumns(level)
        return df
