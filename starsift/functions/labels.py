"""Convert user-supplied topic labels to score column names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.schemas import KEY_COLUMNS

_NAME_PART_PATTERN = "[a-z0-9]+"
_RESERVED_NAMES = ("", *KEY_COLUMNS)


def normalize_label(label: Column) -> Column:
    """Convert a label to snake case, e.g. ``' Add-Money'`` becomes ``add_money``."""
    return F.array_join(
        F.regexp_extract_all(F.lower(label), F.lit(_NAME_PART_PATTERN), 0), "_"
    )


def is_valid_label_name(name: Column) -> Column:
    """Return whether ``name`` is a valid score column name: non-null, non-empty and not a key column."""
    return ~F.coalesce(name, F.lit("")).isin(*_RESERVED_NAMES)


def topic_columns(topics: Sequence[str]) -> list[str]:
    """Return each topic's score column name. Raise ``ValueError`` for empty, duplicate or key column names."""
    if isinstance(topics, str) or not topics:
        raise ValueError("topics must be a non-empty list")
    topic_by_column: dict[str, str] = {}
    for topic in topics:
        name = "_".join(re.findall(_NAME_PART_PATTERN, topic.lower()))
        if name in _RESERVED_NAMES:
            raise ValueError(f"topic {topic!r} gives the unusable column name {name!r}")
        if name in topic_by_column:
            raise ValueError(
                f"topics {topic_by_column[name]!r} and {topic!r} both give the column {name!r}"
            )
        topic_by_column[name] = topic
    return list(topic_by_column)


def topics_from_columns(columns: Sequence[str]) -> list[str]:
    """Convert score column names to topics by replacing underscores with spaces."""
    return [name.replace("_", " ") for name in columns]


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
