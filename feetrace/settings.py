"""Run configuration: the run date, history window length and per-country policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import Enum

from feetrace.periods import Period, review_week


class PhoneMatch(Enum):
    """The join keys used to match an attempt to a subscription that has no tracking id."""

    PHONE = "phone"
    PHONE_KEYWORD = "phone_keyword"
    PHONE_KEYWORD_PLATFORM = "phone_keyword_platform"


@dataclass(frozen=True)
class Policy:
    """Country-specific settings for matching attempts and normalizing keywords.

    `phone_match` holds per-country overrides of `default_phone_match`. `keyword_noise` maps a
    country to text that appears in its subscription keywords but not in its billing messages.
    """

    default_phone_match: PhoneMatch = PhoneMatch.PHONE_KEYWORD_PLATFORM
    phone_match: Mapping[str, PhoneMatch] = field(
        default_factory=lambda: {"BE": PhoneMatch.PHONE, "IQ": PhoneMatch.PHONE_KEYWORD}
    )
    keyword_noise: Mapping[str, str] = field(default_factory=lambda: {"MY": "ON "})


@dataclass(frozen=True)
class Settings:
    """The parameters of a run.

    The library never reads the system clock, so results are reproducible. Pass `run_date`
    explicitly; the CLI passes the current date.
    """

    run_date: date = date(2024, 1, 17)
    history_weeks: int = 6
    policy: Policy = field(default_factory=Policy)

    def __post_init__(self) -> None:
        if self.history_weeks < 1:
            raise ValueError("the history must hold at least the week under review")

    @property
    def week(self) -> Period:
        """The week under review."""
        return review_week(self.run_date)

    @property
    def weeks(self) -> list[Period]:
        """The weeks used by trends and models, oldest first, ending with the review week."""
        return [self.week.weeks_earlier(n) for n in reversed(range(self.history_weeks))]

    @property
    def history(self) -> Period:
        """The history window: a single period covering all of `weeks`."""
        return Period(self.weeks[0].start, self.week.end)


DEFAULTS = Settings()
