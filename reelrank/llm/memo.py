"""Remembering per-word results within a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class Memo(dict):
    """A function of a word whose results are kept, up to ``most`` of them.

    Text repeats a small part of its words most of the time, so a look-up
    replaces nearly all calls.  When it is full, the memo starts afresh.
    """

    def __init__(self, function: Callable[[str], float], most: int = 150_000) -> None:
        self._function = function
        self._most = most

    def __missing__(self, word: str) -> float:
        value = self._function(word)
        if len(word) <= 100:
            self[word] = value
        return value

    def look_up(self, words: Sequence[str]) -> np.ndarray:
        """The function's value for every word."""
        if len(self) > self._most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.float64, len(words))
