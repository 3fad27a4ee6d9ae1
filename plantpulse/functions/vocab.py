"""Domain vocabulary: status sets, enumerations and signal settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_STATUSES = ("OPEN", "PLANNED", "AWAITING_PERMIT", "IN_PROGRESS", "COMPLETED", "CANCELLED")
KINDS = ("PUMP", "COMPRESSOR", "GENERATOR", "SEPARATOR", "EXCHANGER")
ORDER_KINDS = ("CORRECTIVE", "PREVENTIVE", "PREDICTIVE")
PRIORITIES = ("P1", "P2", "P3", "P4")
ORIGINS = ("MANUAL", "ANALYTICS")
PERMIT_STATUSES = ("REQUESTED", "APPROVED", "REJECTED", "IN_PROGRESS", "CLOSED", "CANCELLED")
PERMIT_KINDS = ("HOT_WORK", "CONFINED_SPACE", "ELECTRICAL", "HEIGHT", "GENERAL")
ROLES = ("TECHNICIAN", "SUPERVISOR", "SAFETY", "PLANNER")
APPROVER_ROLES = ("SUPERVISOR", "SAFETY")
ENERGY_KINDS = ("ELECTRICAL", "HYDRAULIC", "PNEUMATIC", "MECHANICAL", "CHEMICAL")
ENTITIES = ("ORDER", "PERMIT")
RISKS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

CLOSED_ORDER = ("COMPLETED", "CANCELLED")
IN_FLIGHT_PERMIT = ("REQUESTED", "APPROVED", "IN_PROGRESS")
ACTIVE_PERMIT = ("APPROVED", "IN_PROGRESS")
FINISHED_PERMIT = ("CLOSED", "REJECTED", "CANCELLED")

# Permit kind requested for an asset kind; anything else asks for GENERAL.
PERMIT_KIND_FOR_ASSET = {
    "COMPRESSOR": "HOT_WORK",
    "GENERATOR": "ELECTRICAL",
    "SEPARATOR": "CONFINED_SPACE",
    "EXCHANGER": "HEIGHT",
}

# Order priority raised for a risk class; a missing risk counts as MEDIUM.
PRIORITY_FOR_RISK = {"CRITICAL": "P1", "HIGH": "P2", "MEDIUM": "P3", "LOW": "P4"}


@dataclass(frozen=True)
class Signal:
    """A monitored sensor signal and how the health model treats it."""

    name: str
    sensitivity: float  # relative deviation that counts as one unit of damage
    daily_places: int  # decimal places of the daily mean
    action: str  # maintenance action when this signal is the worst one
    nominal: tuple[float, ...]  # usual value for each of KINDS
    daily_swing: float  # relative amplitude of the daily cycle


# The four signals in their order of precedence for ties.
SIGNALS = (
    Signal("vibration", 1.00, 3, "inspect_bearings_alignment", (2.5, 3.5, 4.0, 0.8, 0.6), 0.02),
    Signal("temperature", 0.25, 2, "check_lubrication_cooling", (65.0, 95.0, 480.0, 70.0, 55.0), 0.01),
    Signal("pressure", 0.35, 2, "inspect_seals_valves", (95.0, 180.0, 15.0, 12.0, 30.0), 0.005),
    Signal("current", 0.40, 1, "check_motor_load_insulation", (180.0, 520.0, 1200.0, 5.0, 5.0), 0.03),
)
SIGNAL_NAMES = tuple(s.name for s in SIGNALS)

KEEP_PLAN = "keep_preventive_plan"


def is_open_order(status: str | Column = "status") -> Column:
    """An order is open unless it is exactly COMPLETED or CANCELLED."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(~c.isin(*CLOSED_ORDER), F.lit(True))


def is_in(c: str | Column, values) -> Column:
    """Exact membership; a null value is not a member."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(*values), F.lit(False))
