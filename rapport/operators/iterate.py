"""Helpers for iterative jobs: cutting lineage between rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rapport.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the stored copy.

    Each round of an iterative job builds on the previous one; without this
    the plan and the recomputation after a lost executor would grow with
    every round.  The copy lives on the shared checkpoint folder, so a lost
    executor costs a re-read, not a replay of all earlier rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cached first, so the rows are computed once: the eager checkpoint's
    # count fills the cache and the checkpoint write reads from it.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


class RoundKeeper:
    """Keeps the state of an iterative job between rounds.

    Every round's state is cached (memory, spilling to disk), and every
    ``every`` rounds it is also checkpointed to the shared folder, which cuts
    the lineage: a lost executor then replays at most ``every`` rounds.  Two
    generations stay cached, so comparing a round with the one before it
    never recomputes the older one; older caches are released.
    """

    def __init__(self, every: int = 4):
        self.every = every
        self.round = 0
        self._cached: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.round += 1
        if self.round % self.every == 0:
            kept = materialize(df)
        else:
            kept = df.persist()
            self._cached.append(kept)
        while len(self._cached) > 2:
            self._cached.pop(0).unpersist()
        return kept

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached = []
