"""The audience and validation rules, with the reactivation campaign's values as defaults."""

from __future__ import annotations

import dataclasses

#: The event that counts as a conversion.
CONVERSION_EVENT = "application_start"


@dataclasses.dataclass(frozen=True)
class AudienceRules:
    """Who may receive the reactivation message.

    - ``event_type``: the activity that shows intent, compared exactly.
    - ``lookback_days``: events at or after ``as_of`` minus this many days count.
    - ``min_events``: the least number of qualifying events.
    - ``inactive_days``: the last login must be strictly earlier than ``as_of``
      minus this many days.
    - ``statuses``: the subscription statuses allowed, compared exactly.
    - ``until_as_of``: also require events at or before ``as_of`` (used when an
      audience is rebuilt for a past date).
    """

    event_type: str = "search"
    lookback_days: int = 90
    min_events: int = 3
    inactive_days: int = 30
    statuses: tuple[str, ...] = ("churned",)
    until_as_of: bool = False


@dataclasses.dataclass(frozen=True)
class ValidationRules:
    """When an audience may be sent: not empty and at most ``spike_factor`` times
    the average audience of the ``history_days`` days before the run date and the
    run date itself."""

    history_days: int = 7
    spike_factor: float = 2.0
    campaign_type: str = "sms_reactivation"


REACTIVATION = AudienceRules()
DEFAULT_VALIDATION = ValidationRules()
