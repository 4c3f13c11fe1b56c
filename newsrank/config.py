"""Model constants: topics, labels, weights and run defaults.

Everything that the rules and the score depend on lives here, so a run can be
re-parameterised without touching operator code. Topic columns everywhere are
generated from ``Settings.topics``, so any number of topics works.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Topic:
    """One lexicon topic: its key in the lexicon, the label it produces,
    its rank when indexes tie (1 wins) and its weight in the score."""

    key: str
    label: str
    precedence: int
    weight: float


# The six topics of the lexicon, in lexicon order, with output label,
# tie precedence (1 = preferred on equal index) and category weight.
DEFAULT_TOPICS = (
    Topic("macroeconomicas", "Macroeconomia", 2, 2.0),
    Topic("sostenibilidad", "Sostenibilidad", 1, 1.8),
    Topic("innovacion", "Innovacion", 3, 1.7),
    Topic("regulaciones", "Regulaciones", 4, 1.6),
    Topic("alianzas", "Alianzas", 5, 1.4),
    Topic("reputacion", "Reputacion", 6, 1.2),
)

# Participation labels: about the client, about its sector, about neither.
CLIENT = "Cliente"
SECTOR = "Sector"
NOT_APPLICABLE = "No_aplica"
PARTICIPATIONS = (CLIENT, SECTOR, NOT_APPLICABLE)

# Topic label when no topic term occurs; category labels for a relevant pair
# without topic and for an irrelevant pair.
NO_TOPIC = "Ninguna"
OTHER = "Otra"
DISCARDED = "Descartable"

# Legal-form words removed from client names before matching.
LEGAL_FORMS = ("sa", "ltd", "ltda")
# Optional plural endings accepted after a lexicon term.
PLURAL_ENDINGS = ("s", "es", "ses")

# Feedback actions that count as interest, and the full set of known actions.
ENGAGED_ACTIONS = ("open", "save", "share")
FEEDBACK_ACTIONS = ("open", "save", "share", "dismiss")


@dataclass(frozen=True)
class Settings:
    """Parameters of one recommendation run."""

    topics: tuple[Topic, ...] = DEFAULT_TOPICS
    team: str = "newsrank"
    as_of: dt.date = dt.date(2022, 9, 1)
    # Weight of a title hit relative to a body hit in a topic index.
    title_weight: int = 3
    # Score weight of each participation label.
    participation_weights: dict = field(
        default_factory=lambda: {CLIENT: 2.0, SECTOR: 1.0}
    )
    # Score weight of the category of a pair without topic.
    other_weight: float = 0.5

    @property
    def topic_keys(self) -> list[str]:
        return [t.key for t in self.topics]

    @property
    def by_precedence(self) -> list[Topic]:
        return sorted(self.topics, key=lambda t: t.precedence)

    @property
    def category_weights(self) -> dict[str, float]:
        weights = {t.label: t.weight for t in self.topics}
        weights[OTHER] = self.other_weight
        return weights

    @property
    def categories(self) -> list[str]:
        return [t.label for t in self.topics] + [OTHER, DISCARDED]

    def with_(self, **changes) -> "Settings":
        from dataclasses import replace

        return replace(self, **changes)


DEFAULT = Settings()


def as_date(value) -> dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
