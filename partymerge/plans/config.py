"""Codes and lists the consolidation jobs are configured with.

Every job takes these as parameters; the defaults below describe the
customer data this package was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from partymerge.functions.regions import RegionRule

# Booking sites that decide a record's region; any other site keeps the
# record's instance code as its region.
DEFAULT_REGION_RULES: tuple[RegionRule, ...] = (
    RegionRule("ZONE_W", ("Arvenland", "Belmora", "Castavia", "Dorvik", "Eskaria", "Fenmoor",
                          "Galdria", "Halvoria", "Istrena", "Jorvale", "Kestria")),
    RegionRule("ZONE_E", ("Lunmark",)),
    RegionRule("ZONE_N", ("Morvane (Hub)", "Morvane (Stand Alone)")),
)

# Instance codes renamed after a system migration: old code -> new code.
DEFAULT_INSTANCE_RENAMES: dict[str, str] = {"CORE_KLX": "CORE_KL"}

# Snapshot tables of the monthly history are named <marker><YYYYMM>.
DEFAULT_SNAPSHOT_MARKER = "CRD_HIST_SNAP_"

# Live sites: instance codes starting with this prefix, except the retired one.
DEFAULT_SITE_PREFIX = "CORE"
DEFAULT_RETIRED_INSTANCE = "CORE_JX"

# Reporting window used when a requested window number is not defined.
DEFAULT_REPORTING_WINDOW = ("200709", "202512")

# How many rows ahead a gap may be filled from.
DEFAULT_LOOK_AHEAD = 3


@dataclass(frozen=True)
class Consolidation:
    """Parameters of the consolidation jobs."""

    region_rules: tuple[RegionRule, ...] = DEFAULT_REGION_RULES
    instance_renames: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_INSTANCE_RENAMES))
    snapshot_marker: str = DEFAULT_SNAPSHOT_MARKER
    site_prefix: str = DEFAULT_SITE_PREFIX
    retired_instance: str = DEFAULT_RETIRED_INSTANCE
    default_window: tuple[str, str] = DEFAULT_REPORTING_WINDOW
    look_ahead: int = DEFAULT_LOOK_AHEAD


DEFAULTS = Consolidation()
