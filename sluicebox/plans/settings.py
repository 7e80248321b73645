"""Thresholds and reference time used to validate events."""

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from sluicebox.functions.times import DAY, HOUR, MINUTE

FUTURE_TOLERANCE = "silver.accuracy.future_tolerance_seconds"
LATE_THRESHOLD = "silver.timeliness.late_threshold_seconds"
WATERMARK_DURATION = "silver.dedup.watermark_duration"
ALLOWED_TYPES = "silver.validity.allowed_types"
STRICT = "silver.quality.strict"
MIN_YEAR = "silver.accuracy.min_year"

_UNIT_SECONDS = {
    "second": 1,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}


def _parse_list(text: str) -> tuple[str, ...]:
    return tuple(item.strip() for item in text.split(","))


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(text)
    return text.lower() == "true"


_SESSION_KEYS = {
    "future_tolerance_seconds": (FUTURE_TOLERANCE, int),
    "late_threshold_seconds": (LATE_THRESHOLD, int),
    "watermark_duration": (WATERMARK_DURATION, str),
    "allowed_types": (ALLOWED_TYPES, _parse_list),
    "strict": (STRICT, _parse_bool),
    "min_year": (MIN_YEAR, int),
}


@dataclass(frozen=True)
class Settings:
    """Settings for one run. Without ``as_of``, the reference time is the start of each batch."""

    as_of: datetime | None = None
    future_tolerance_seconds: int = 300
    late_threshold_seconds: int = 600
    watermark_duration: str = "2 hours"
    allowed_types: tuple[str, ...] = ("edit", "new", "log", "categorize")
    strict: bool = False
    min_year: int = 2001

    @classmethod
    def from_session(
        cls, spark: SparkSession, as_of: datetime | None = None
    ) -> "Settings":
        """Read the ``silver.*`` session config, using defaults for missing keys."""
        values = {}
        for name, (key, parse) in _SESSION_KEYS.items():
            text = spark.conf.get(key, None)
            if text is None:
                continue
            try:
                values[name] = parse(text)
            except ValueError:
                raise ValueError(f"cannot read {text!r} as a value of {key}") from None
        return cls(as_of, **values)

    @property
    def watermark_seconds(self) -> int:
        """The watermark delay in seconds, parsed from a duration such as ``1 hour 30 minutes``."""
        tokens = self.watermark_duration.lower().removeprefix("interval").split()
        try:
            terms = zip(tokens[::2], tokens[1::2], strict=True)
            return sum(
                int(count) * _UNIT_SECONDS[unit.removesuffix("s")]
                for count, unit in terms
            )
        except (KeyError, ValueError):
            raise ValueError(
                f"cannot read {self.watermark_duration!r} as a duration"
            ) from None

    def pinned(self) -> "Settings":
        """Return settings with a fixed ``as_of``, so validation is consistent across queries."""
        return self if self.as_of else replace(self, as_of=datetime.now(timezone.utc))
