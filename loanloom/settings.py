"""The business date and business rules shared by all jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Job configuration: every input other than the source tables.

    Jobs use ``as_of`` instead of the system clock, so rerunning any date gives the same result.
    """

    as_of: date = date(2026, 11, 17)
    # The first month that has loan snapshots.
    first_period: str = "202512"

    branches: tuple[str, ...] = tuple(f"{number:02d}" for number in range(1, 14))
    # Display names for the stored boards and lists; defaults to the branch code.
    branch_names: Mapping[str, str] = field(default_factory=dict, hash=False)
    # Some officers are recorded under another office and are remapped by login suffix:
    # (stored branch, login suffix, actual branch).
    branch_by_login: tuple[tuple[str, str, str], ...] = (
        ("98", "10", "10"),
        ("98", "11", "11"),
        ("98", "12", "12"),
        ("98", "13", "13"),
        ("98", "6", "06"),
        ("98", "7", "07"),
        ("01", "9", "09"),
    )

    credit_group: str = "CREDITOS"
    analyst_title: str = "ANALISTA DE CREDITOS"
    recovery_title: str = "RECUPERADOR"
    # Logins that count neither as credit officers nor as analysts.
    excluded_users: tuple[str, ...] = ("U3", "U20")
    # Logins that count as credit officers but not as analysts.
    excluded_analysts: tuple[str, ...] = ("U41",)

    off_board_products: tuple[str, ...] = ("52",)
    inclusive_products: tuple[str, ...] = ("42", "44")
    first_refresh: time = time(8, 0)
    last_refresh: time = time(21, 58)
    refresh_seconds: int = 120

    term_deposit_type: str = "03"
    term_deposit_subtypes: tuple[str, ...] = ("102", "103")
    head_office: str = "98"

    # Scores range from 0 to 100. A high-risk score triggers an alert.
    high_risk: float = 75.0
    medium_risk: float = 50.0

    # The months that the leaderboard covers; defaults to the three months up to ``as_of``.
    campaign_periods: tuple[str, ...] = ()
    operations_weight: float = 40.0
    growth_weight: float = 40.0
    insurance_weight: float = 20.0

    # Branches are still entering their daily goals before this hour.
    goals_ready_hour: int = 10

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            object.__setattr__(self, name, _freeze(value))

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file keyed by field name; omitted fields use their defaults."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def period(self) -> str:
        """The current month, as yyyyMM."""
        return self.months_back(0)

    @property
    def day_end(self) -> datetime:
        return datetime.combine(self.as_of, time.max)

    @property
    def yesterday(self) -> date:
        return self.as_of - timedelta(days=1)

    @property
    def last_month_end(self) -> date:
        return self.as_of - timedelta(days=self.as_of.day)

    @property
    def campaign(self) -> tuple[str, ...]:
        return self.campaign_periods or (
            self.months_back(2),
            self.months_back(1),
            self.period,
        )

    def months_back(self, months: int) -> str:
        """Return the period ``months`` calendar months before the current one."""
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - 1 - months, 12)
        return f"{year:04d}{month + 1:02d}"


def _freeze(value: object) -> object:
    """Recursively convert lists to tuples."""
    return tuple(map(_freeze, value)) if isinstance(value, list) else value


DEFAULTS = Settings()
