"""Configuration specific to each loyalty programme."""

from dataclasses import dataclass

from patronage.functions.text import PARTNER_PREFIX


@dataclass(frozen=True)
class ProgrammeConfig:
    """Codes identifying card and partner postings, and whether the cohort requires `is_active`."""

    card_source: int = 0
    partner_type: int = 1282
    partner_prefix: str = PARTNER_PREFIX
    require_is_active: bool = False


DEFAULT_PROGRAMME = ProgrammeConfig()
