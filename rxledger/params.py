"""Report parameters and fixed vocabularies.

Reports never read the wall clock: the caller passes ``as_of``. Defaults
match the pharmacy's standard reporting settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Claims dated before this day are not reported on.
HISTORY_FLOOR = dt.date(2025, 1, 1)
# Share of infusion cash the partner pharmacy earns.
PARTNER_RATE = 0.30
# Estimated cash per unpaid infusion.
INFUSION_ESTIMATE = 37500
# Days during which an unpaid script is still recoverable.
RECOVERY_HORIZON_DAYS = 30
# Months of unfilled history in the reason breakdown.
REASON_LOOKBACK_MONTHS = 3
# Days of scoped history in the default custom window.
CUSTOM_WINDOW_DAYS = 360

# Payer message meaning the script was sent to another pharmacy's network.
NETWORK_REJECTION = "M/I PHARMACY NUMBER"
# Next step shown when a priority has no guidance of its own.
DEFAULT_GUIDANCE = "Follow up with pharmacy or prescriber's office."
# Triage buckets in report order; anything unmatched is "other".
BUCKET_ORDER = ("actionable", "transfer-out", "waiting", "likely lost", "other")
# Priorities meaning the script left for another pharmacy.
TRANSFER_PRIORITIES = ("Transfer", "Approved - Transfer")

# Patient-identifying column names removed before any claim export, as raw
# feed headers and as the snake_case names the prepared tables use.
IDENTIFIER_COLUMNS = (
    "Patient Full Name", "Patient Contact #", "Patient Phone", "Patient Phone #",
    "Patient Email", "Patient Address", "MRN", "Medical Record Number",
    "patient_full_name", "patient_contact", "patient_phone", "patient_email",
    "patient_address", "mrn", "medical_record_number",
)

# Credential words ignored when matching remittance prescriber names.
NAME_STOP_WORDS = ("md", "dpm", "pa", "np", "do", "phd", "rn", "dds", "dmd")

# Window presets: name -> (unit, amount) looking back from as_of.
WINDOW_PRESETS = {
    "7d": ("days", 7),
    "30d": ("days", 30),
    "3m": ("months", 3),
    "12m": ("months", 12),
}

# Date ranges that the report filters offer, besides a custom one.
FILTER_RANGES = {"Last 7 Days": "7d", "Last 30 Days": "30d", "Last Quarter": "3m", "Last Year": "12m"}


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def minus_months(day: dt.date, months: int) -> dt.date:
    """Calendar-month offset, clamped to the month's last day (like ``add_months``)."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    nxt = dt.date(year + (month // 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


@dataclass(frozen=True)
class Window:
    """Inclusive reporting window: ``start`` 00:00 through ``end`` 00:00."""

    start: dt.date
    end: dt.date

    @property
    def label(self) -> str:
        return f"Date Range: {self.start.isoformat()} to {self.end.isoformat()}"


def window_for(as_of: dt.date | str, preset: str = "12m") -> Window:
    """Window of a preset ending at ``as_of`` midnight."""
    end = as_date(as_of)
    unit, n = WINDOW_PRESETS[preset]
    start = end - dt.timedelta(days=n) if unit == "days" else minus_months(end, n)
    return Window(start, end)


@dataclass(frozen=True)
class ReportParams:
    """Everything a report needs besides its input tables."""

    as_of: dt.date = dt.date(2026, 6, 30)
    preset: str = "12m"
    custom: Window | None = None
    horizon_days: int = RECOVERY_HORIZON_DAYS
    floor: dt.date = HISTORY_FLOOR
    lookback_months: int = REASON_LOOKBACK_MONTHS
    partner_rate: float = PARTNER_RATE
    infusion_estimate: int = INFUSION_ESTIMATE
    # Prepared claims table, stored by month, to report from; None prepares the landed lines.
    claims_table: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def window(self) -> Window:
        return self.custom or window_for(self.as_of, self.preset)

    @property
    def recovery_cutoff(self) -> dt.date:
        return as_date(self.as_of) - dt.timedelta(days=self.horizon_days)

    @property
    def lookback_start(self) -> dt.date:
        return minus_months(as_date(self.as_of), self.lookback_months)


DEFAULTS = ReportParams()
