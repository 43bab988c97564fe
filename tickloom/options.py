"""Runtime options for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StreamOptions:
    """Settings common to all streaming jobs.

    Attributes:
        checkpoint: Shared directory for offsets and state. Restarting with the same directory resumes the job.
        first_offsets: Starting offsets when there is no checkpoint: ``latest`` or ``earliest``.
            Kafka sources also accept per-partition offsets as JSON.
        drain: Process the available data and stop, instead of waiting for more.
        interval_seconds: Trigger interval, the minimum time between the starts of two micro-batches.
        batch_limit: Maximum messages (Kafka) or files (file sources) per micro-batch, to process a backlog in steps.
            Jobs that wait for late data accept it only with ``drain``, and finalise nothing before the last batch.
    """

    checkpoint: str
    first_offsets: str = "latest"
    drain: bool = False
    interval_seconds: float = 0
    batch_limit: int | None = None

    def for_stage(self, name: str) -> StreamOptions:
        """Return options for a pipeline stage that has its own checkpoint and reads all upstream output."""
        return replace(
            self, checkpoint=f"{self.checkpoint}/{name}", first_offsets="earliest"
        )

    def require_arrival_order(self) -> None:
        """For jobs whose answers depend on the order of arrival, which the steps of a backlog do not keep."""
        if self.batch_limit:
            raise ValueError(
                "this job must see messages in order of arrival, so it takes no batch_limit"
            )
