"""Helpers for the wide table, which joins reviews with their sentiment, need and complaint scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.functions.labels import quote_identifier
from starsift.operators.sizes import collect_at_most
from starsift.schemas import WIDE

MAX_COUNTRIES = 1_000

_STRING_MAP_TYPE = "map<string, string>"


@dataclass(frozen=True)
class Country:
    """A ``market`` and its ``label`` in the wide table. ``name`` and ``replica`` are used in location templates."""

    market: str
    label: str
    name: str = ""
    replica: str = ""

    def locate(self, template: str) -> str:
        """Substitute ``{market}``, ``{country}`` (the lowercase name) and ``{replica}`` in a location template."""
        for field, value in (
            ("market", self.market),
            ("country", self.name.lower()),
            ("replica", self.replica),
        ):
            template = str(template).replace(f"{{{field}}}", value)
        return template


def is_per_country(location: str) -> bool:
    """Return whether a location contains a placeholder supported by :meth:`Country.locate`."""
    return Country("", "").locate(location) != str(location)


def collect_countries(markets: DataFrame) -> list[Country]:
    """Collect a markets table into a list of :class:`Country` objects."""
    countries_df = markets.select(
        "market", "country_merge", "country", "country_short_replica"
    )
    return [
        Country(*row)
        for row in collect_at_most(countries_df, MAX_COUNTRIES, "countries")
    ]


def validate_countries(countries: Sequence[Country]) -> None:
    """Raise ``ValueError`` if the list is empty, or if any market or label is missing or duplicated."""
    if not countries:
        raise ValueError("the country list is empty")
    for values in (
        [country.market for country in countries],
        [country.label for country in countries],
    ):
        if not all(values):
            raise ValueError("every country needs a market and a label")
        if duplicates := sorted({value for value in values if values.count(value) > 1}):
            raise ValueError(f"the country list repeats {', '.join(duplicates)}")


def filter_by_countries(df: DataFrame, countries: Sequence[Country]) -> DataFrame:
    """Filter to the markets in ``countries`` and add the ``country`` label."""
    label_by_market = {country.market: country.label for country in countries}
    market = F.col("market")
    return df.filter(market.isin(*label_by_market)).withColumn(
        "country", nested_literal(label_by_market, _STRING_MAP_TYPE)[market]
    )


def with_market(df: DataFrame, countries: Sequence[Country]) -> DataFrame:
    """Add a ``market`` column by looking up each row's ``country``."""
    market_by_label = {country.label: country.market for country in countries}
    return df.withColumn(
        "market", nested_literal(market_by_label, _STRING_MAP_TYPE)[F.col("country")]
    )


def select_wide_columns(joined: DataFrame, countries: Sequence[Country]) -> DataFrame:
    """Filter joined rows to ``countries`` and select the 29 columns of the wide table."""
    return filter_by_countries(joined, countries).selectExpr(
        *map(quote_identifier, WIDE.names)
    )
