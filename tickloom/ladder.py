"""Window sets: the labelled window durations over which statistics are computed."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_PATTERN = r"([1-9][0-9]{0,9})([smhd])"
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def label_seconds(label: str) -> int:
    """Convert a window label such as ``30s``, ``5m``, ``1h`` or ``1d`` to a duration in seconds."""
    match = re.fullmatch(LABEL_PATTERN, label)
    if match is None:
        raise ValueError(f"{label!r} is not a window label such as 30s, 5m, 1h or 1d")
    return int(match[1]) * _UNIT_SECONDS[match[2]]


@dataclass(frozen=True)
class WindowSet:
    """Window labels in ascending order of duration. Each defines epoch-aligned, end-exclusive tumbling windows."""

    labels: tuple[str, ...]

    @classmethod
    def of(cls, *labels: str) -> WindowSet:
        if not labels or len(set(labels)) < len(labels):
            raise ValueError(
                f"a ladder needs at least one label and none twice, got {labels}"
            )
        return cls(tuple(sorted(labels, key=label_seconds)))

    @classmethod
    def parse(cls, text: str) -> WindowSet:
        """Parse a comma-separated list of window labels such as ``30s,1m,5m``."""
        return cls.of(*text.split(","))

    def __str__(self) -> str:
        return ",".join(self.labels)

    @property
    def lengths(self) -> tuple[int, ...]:
        """The window durations in seconds."""
        return tuple(map(label_seconds, self.labels))

    @property
    def grain(self) -> int:
        """The greatest common divisor of the window durations, in seconds."""
        return math.gcd(*self.lengths)

    @property
    def cycle(self) -> int:
        """The least common multiple of the window durations, in seconds. No window crosses a cycle boundary."""
        return math.lcm(*self.lengths)

    def rungs(self) -> Column:
        """Return the windows as a literal array of ``struct<window_label, window_seconds>``."""
        window_structs = (
            f"struct('{label}' AS window_label, {seconds} AS window_seconds)"
            for label, seconds in zip(self.labels, self.lengths)
        )
        return F.expr(f"array({', '.join(window_structs)})")

    def has(self, label: Column) -> Column:
        """Return whether ``label`` exactly matches a label in this set."""
        return label.isin(*self.labels)

    def seconds_of(self, label: Column) -> Column:
        """Return the window duration in seconds for ``label``, or null if it is not in this set."""
        return F.try_element_at(F.map_from_entries(self.rungs()), label)


STANDARD_WINDOWS = WindowSet.of("30s", "1m", "5m", "15m", "30m", "1h")
SHORT_WINDOWS = WindowSet.of("5s", "10s", "15s", "20s", "25s", "30s")
HOURLY_WINDOWS = WindowSet.of("1h", "3h", "6h", "12h", "1d")
