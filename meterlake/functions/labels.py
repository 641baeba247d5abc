"""Human-readable labels for payment codes and trip durations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class CodeLabels:
    """A code-to-label mapping with a default label for unknown and null codes."""

    known: Mapping[int, str]
    otherwise: str

    def of(self, column: str) -> Column:
        code = col(column)
        cases = (when(code == value, label) for value, label in self.known.items())
        return coalesce(*cases, lit(self.otherwise))


CARD_PAYMENT = 1
METERED_TARIFF = 1
FLAT_AIRPORT_TARIFF = 2

# Published labels for each payment code. The silver and gold layers differ in spelling and in how
# they handle codes 5 and 6; reports filter on these exact strings.
SILVER_PAYMENT_LABELS = CodeLabels(
    {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}, otherwise="Unknown"
)
PAYMENT_NAMES = CodeLabels(
    {
        1: "Credit Card",
        2: "Cash",
        3: "No Charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided Trip",
    },
    otherwise="Other",
)
PAYMENT_DESCRIPTIONS = CodeLabels(
    {
        1: "Standard credit card payment",
        2: "Cash payment",
        3: "No charge for trip",
        4: "Payment disputed",
        5: "Payment type not recorded",
        6: "Trip was voided",
    },
    otherwise="Unknown payment type",
)

# Inclusive lower and upper bounds of the medium duration band, in minutes.
MEDIUM_TRIP_MINUTES = (15, 45)


def duration_band(column: str) -> Column:
    """Classify a duration in minutes as ``short``, ``medium`` or ``long``."""
    minutes = col(column)
    lower_bound, upper_bound = MEDIUM_TRIP_MINUTES
    return (
        when(minutes < lower_bound, "short")
        .when(minutes <= upper_bound, "medium")
        .otherwise("long")
    )
