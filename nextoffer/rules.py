"""Business rules and their defaults, passed to operators as a ``Rules`` instance."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Billing statuses that count as an active subscription.
ACTIVE_STATUSES = ("Ativo", "Atendido", "Em ativação", "Aguardando ativação")

# Products excluded from both recommendations and purchase histories.
EXCLUDED_ITEMS = (
    "Descontinuados",
    "Parcerias",
    "One Drive",
    "STREAMING_AUDIO_VIDEO",
    "Orago",
    "WR",
)

# Maps known misspellings to canonical product names.
ITEM_ALIASES = {"PABX Virtual ": "PABX Virtual"}

# Months per billing period label; any other label is billed monthly.
PERIOD_MONTHS = {"Trienal": 36, "Anual": 12, "Semestral": 6, "Trimestral": 3}

# Billing statuses are normalized to one of these two states.
ACTIVE_STATE, INACTIVE_STATE = "ativo", "inativo"

# Placeholder for an empty history slot in wide tables and matrix keys.
EMPTY_SLOT = "fim"


@dataclass(frozen=True)
class Rules:
    """Purchase eligibility and history length settings. String matching is exact."""

    active_statuses: tuple[str, ...] = ACTIVE_STATUSES
    excluded_items: tuple[str, ...] = EXCLUDED_ITEMS
    item_aliases: Mapping[str, str] = field(default_factory=ITEM_ALIASES.copy)
    period_months: Mapping[str, int] = field(default_factory=PERIOD_MONTHS.copy)
    slots: int = 11

    def __post_init__(self) -> None:
        if self.slots < 2:
            raise ValueError(
                "a history needs at least two slots: a key and what followed it"
            )

    @property
    def key_slots(self) -> int:
        """Number of slots in the lookup key; the last slot is only a prediction target."""
        return self.slots - 1

    @property
    def levels(self) -> range:
        """Slot numbers that can be predicted from the preceding slots."""
        return range(2, self.slots + 1)


DEFAULT_RULES = Rules()
