"""The event contract: fields, header aliases, value rules and report thresholds.

The defaults describe the well-being survey observations: a country, a survey
year, six explanatory features and the happiness score that models predict.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Header texts used by the yearly extracts, mapped to contract field names.
DEFAULT_ALIASES = {
    "country": ("Country", "Country or region"),
    "actual_happiness_score": ("Happiness Score", "Happiness.Score", "Score"),
    "gdp": ("Economy (GDP per Capita)", "Economy..GDP.per.Capita.", "GDP per capita"),
    "family": ("Family", "Social support"),
    "health": ("Health (Life Expectancy)", "Health..Life.Expectancy.", "Healthy life expectancy"),
    "freedom": ("Freedom", "Freedom to make life choices"),
    "generosity": ("Generosity",),
    "corruption": ("Trust (Government Corruption)", "Trust..Government.Corruption.",
                   "Perceptions of corruption"),
}

# Processing statuses of a landed message.
RECEIVED = "RECEIVED"
VALID = "VALID"
INVALID_SCHEMA = "INVALID_SCHEMA"
INVALID_VALUES = "INVALID_VALUES"
PREDICTION_ERROR = "PREDICTION_ERROR"
STATUSES = (RECEIVED, VALID, INVALID_SCHEMA, INVALID_VALUES, PREDICTION_ERROR)

# Error bands of the reports, on the stored prediction error.
LOW_BAND, MEDIUM_BAND, HIGH_BAND = "Low error", "Medium error", "High error"


@dataclass(frozen=True)
class Contract:
    """What a valid observation looks like and how it is stored."""

    country: str = "country"
    year: str = "year"
    features: tuple[str, ...] = ("gdp", "family", "health", "freedom", "generosity", "corruption")
    target: str = "actual_happiness_score"
    aliases: dict = field(default_factory=lambda: dict(DEFAULT_ALIASES))
    min_year: int = 2015
    max_year: int = 2019
    max_target: float = 10.0
    booleans_are_numbers: bool = True
    max_country_chars: int = 150
    feature_precision: tuple[int, int] = (10, 6)
    score_precision: tuple[int, int] = (6, 3)
    low_band: float = 0.25
    high_band: float = 0.75

    @property
    def fields(self) -> tuple[str, ...]:
        """All fields in validation order."""
        return (self.country, self.year, *self.features, self.target)

    @property
    def numbers(self) -> tuple[str, ...]:
        """Numeric fields checked for sign, in validation order."""
        return (*self.features, self.target)

    @property
    def mapped_fields(self) -> tuple[str, ...]:
        """Fields an extract header must provide (the year comes from the file name)."""
        return (self.country, *self.features, self.target)


DEFAULT_CONTRACT = Contract()
