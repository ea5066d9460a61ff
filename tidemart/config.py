"""Run settings shared by every job: the cleaning profile and the run clock."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Profile:
    """What differs between the full daily job and the lighter standalone job.

    ``clean`` turns on trimming and null defaults in staging; the revenue
    statuses decide which orders earn revenue in every mart; ``top_products``
    is how many ranks the top products mart keeps.
    """

    name: str
    revenue_statuses: tuple[str, ...]
    top_products: int
    clean: bool


# Statuses that earn revenue in the full job, and the mart size it keeps.
FULL = Profile("full", ("COMPLETED", "DELIVERED", "SHIPPED", "PAID"), 50, True)
# The standalone job leaves PAID out, keeps 20 products and does not clean text.
BASIC = Profile("basic", ("COMPLETED", "DELIVERED", "SHIPPED"), 20, False)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class RunClock:
    """The run date (``as_of``) and the audit timestamp (``now``) of one run.

    Both are read once per run so every table written by the run carries the
    same ``_updated_at`` and the same period labels.
    """

    as_of: dt.date = field(default_factory=lambda: _utc_now().date())
    now: dt.datetime = field(default_factory=_utc_now)

    @staticmethod
    def of(as_of: dt.date | str | None = None, now: dt.datetime | None = None) -> "RunClock":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        now = now or _utc_now()
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        return RunClock(as_of=as_of or now.date(), now=now)
