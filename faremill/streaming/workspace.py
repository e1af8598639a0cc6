"""Start and monitor checkpointed streaming queries."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faremill.session import overridden

log = logging.getLogger(__name__)

DEFAULT_TRIGGER_SECONDS = 30

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Workspace:
    """Output paths, checkpoint locations and trigger interval for streaming queries.

    The output called ``name`` is written to ``<base>/<name>`` and its checkpoint to
    ``<base>/checkpoints/<name>``. With ``trigger_seconds=None`` a query uses the ``availableNow``
    trigger: it processes the available input and then stops.

    `append` and `for_each_batch` start or resume their queries and block until they terminate.
    If a query fails, they log its name, stop the others and re-raise its error.
    """

    base: str
    trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return posixpath.join(self.base, name)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named output."""
        return posixpath.join(self.base, "checkpoints", name)

    def append(
        self, outputs: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Append each stream to its named Parquet output with exactly-once semantics."""
        with self._running() as queries:
            for name, df in outputs.items():
                writer = df.writeStream.format("parquet").outputMode("append")
                writer = writer.partitionBy(*partition_by).option(
                    "path", self.path(name)
                )
                queries[name] = self._start(name, writer)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``batch_handler`` on each micro-batch. A batch may be replayed after a crash.

        ``settings`` apply only to this query, which copies the session config when it starts.
        """
        writer = df.writeStream.outputMode(mode).foreachBatch(batch_handler)
        with self._running() as queries, overridden(df.sparkSession, settings or {}):
            queries[name] = self._start(name, writer)

    @contextmanager
    def _running(self) -> Iterator[dict[str, StreamingQuery]]:
        """Track the queries started in the block, await termination, and always stop them."""
        queries = {}
        try:
            yield queries
            self._wait_for(queries)
        finally:
            for query in queries.values():
                query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        return writer.start(checkpointLocation=self.checkpoint(name))

    def _wait_for(self, queries: Mapping[str, StreamingQuery]) -> None:
        # availableNow queries finish independently; long-running ones must all stop if one does.
        stop_condition = all if self.trigger_seconds is None else any
        last_logged = dict.fromkeys(queries, -1)
        done = False
        while not done:
            done = stop_condition(
                [_has_terminated(name, query) for name, query in queries.items()]
            )
            if log.isEnabledFor(logging.INFO):
                last_logged = {
                    name: _log_batch(name, queries[name], last_logged[name])
                    for name in queries
                }


def _log_batch(name: str, query: StreamingQuery, last_logged_id: int) -> int:
    """Log the query's latest batch if it is new and non-empty; return the last logged batch ID."""
    progress = query.lastProgress
    if not progress or not progress.numInputRows or progress.batchId == last_logged_id:
        return last_logged_id
    log.info("%s: batch %d read %d rows", name, progress.batchId, progress.numInputRows)
    return progress.batchId


def _has_terminated(name: str, query: StreamingQuery) -> bool:
    try:
        return query.awaitTermination(_POLL_SECONDS)
    except StreamingQueryException:
        log.error("the %s output failed; stopping the job", name)
        raise
