"""Configuration knobs of the pipeline: layer namespaces, dictionary prefix, placeholder."""

from __future__ import annotations

from dataclasses import dataclass, field

# The benefit files a plan-benefit package lands; pbp_plan_area is landed to bronze
# but is not a silver candidate (it is a service-area list, not a benefit file).
BENEFIT_TABLES = (
    "pbp_section_a",
    "pbp_section_d",
    "pbp_b1a_inpat_hosp",
    "pbp_b4_emerg_urgent",
    "pbp_b7_health_prof",
    "pbp_b10_amb_trans",
    "pbp_b13_other_services",
    "pbp_b16_dental",
)
AREA_TABLE = "pbp_plan_area"
LANDING_TABLES = BENEFIT_TABLES + (AREA_TABLE,)
DICTIONARY_TABLE = "benefit_dictionary"

# Benefit files that already have a successor for the next plan year, stored as next_* instead of pbp_*.
RENEWED_TABLES = (
    "pbp_section_a",
    "pbp_section_d",
    "pbp_b1a_inpat_hosp",
    "pbp_b4_emerg_urgent",
    "pbp_b7_health_prof",
    "pbp_b16_dental",
)

# Section A carries one header row per plan segment; gold's plan_master is built from it.
SECTION_A = "pbp_section_a"

# The benefit files that each gold table is designed to be built from.
GOLD_SECTIONS = {
    "plan_master": (SECTION_A,),
    "plan_costsharing": (
        "pbp_section_d", "pbp_b1a_inpat_hosp", "pbp_b4_emerg_urgent", "pbp_b7_health_prof", "pbp_b10_amb_trans", "pbp_b16_dental",
    ),
    "plan_limits": ("pbp_b13_other_services",),
    "plan_services_long": ("pbp_b10_amb_trans", "pbp_b13_other_services", "pbp_b16_dental"),
}

GOLD_TABLES = ("plan_master", "plan_services_long", "plan_costsharing", "plan_limits")


@dataclass(frozen=True)
class Config:
    """Where each layer lives and how enrichment treats missing values.

    ``namespace`` prefixes every catalog database, so several independent lakes
    can share one session (``<namespace>bronze``, ``<namespace>silver``, ...).
    ``own_file`` decodes each field by the dictionary entries of its own file only.
    ``root`` is the folder the tables' files are written under; it should be a
    shared location on a cluster (the session's ``spark.checkpoint.dir`` by default).
    """

    root: str
    namespace: str = ""
    prefix: str = "bendict_"
    use_placeholder: bool = True
    placeholder: str = "novalue"
    own_file: bool = False
    layers: tuple = field(default=("bronze", "silver", "gold", "audit"))

    def db(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.db(layer)}/{table}"
