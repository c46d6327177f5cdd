"""Run parameters shared by the jobs, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunParams:
    """Reporting period (inclusive dates) and the knobs of the scenario jobs."""

    period_start: str = "2026-04-01"
    period_end: str = "2026-06-30"
    # Purchase orders dated after this day do not enter landed cost; defaults to period_end.
    cost_cutoff: str | None = None
    spend_targets: tuple[float, ...] = (0.0, 0.01, 0.05, 0.08)
    cost_shocks: tuple[float, ...] = (-0.25, 0.25)
    refund_metric: str = "unit_refund_rate"
    # Cut-offs for the closed-period change check.
    as_of_1: str = "2026-03-01 00:00:00"
    as_of_2: str = "2026-07-01 00:00:00"
    materiality: float = 0.01
    replay_cutoff: str = "2026-01-01 00:00:00"
    snapshot_date: str = "2026-06-30"
    data_span: tuple[str, str] = ("2025-01-01", "2026-06-30")
    extra: dict = field(default_factory=dict)

    @property
    def cutoff(self) -> str:
        return self.cost_cutoff or self.period_end

    @property
    def period_days(self) -> int:
        from datetime import date

        s = date.fromisoformat(self.period_start)
        e = date.fromisoformat(self.period_end)
        return (e - s).days + 1
