"""Redact and count personal data (PII) in review text columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.functions.labels import quote_identifier
from starsift.functions.privacy import (
    REDACTION_RULES,
    RedactionRule,
    match_counts,
    redact,
)
from starsift.schemas import TEXT_FIELDS


def redact_columns(
    df: DataFrame,
    columns: Sequence[str] = TEXT_FIELDS,
    rules: Sequence[RedactionRule] = REDACTION_RULES,
) -> DataFrame:
    """Replace personal data in the given columns with placeholders."""
    return df.withColumns({name: redact(F.col(name), rules) for name in columns})


def redact_and_flag(
    df: DataFrame,
    columns: Sequence[str] = TEXT_FIELDS,
    rules: Sequence[RedactionRule] = REDACTION_RULES,
) -> DataFrame:
    """Apply :func:`redact_columns` and add a ``redacted`` flag marking the rows that changed."""
    text_array_sql = f"array({', '.join(map(quote_identifier, columns))})"
    redacted_df = redact_columns(
        df.selectExpr("*", f"{text_array_sql} AS _before"), columns, rules
    )
    return redacted_df.selectExpr(
        "* EXCEPT (_before)", f"NOT (_before <=> {text_array_sql}) AS redacted"
    )


def count_personal_data(
    df: DataFrame,
    columns: Sequence[str] = TEXT_FIELDS,
    rules: Sequence[RedactionRule] = REDACTION_RULES,
) -> DataFrame:
    """Count the matches that redaction would replace and the rows affected, per market, column and rule kind."""
    texts = df.unpivot("market", list(columns), "column_name", "text")
    rule_matches = texts.select(
        "*",
        F.posexplode_outer(match_counts(F.col("text"), rules)).alias("rule", "matches"),
    )
    counts = rule_matches.groupBy("market", "column_name", "rule").agg(
        F.sum("matches").alias("match_count"),
        F.count_if(F.col("matches") > 0).alias("rows_affected"),
    )
    kind = F.get(nested_literal([rule.kind for rule in rules]), "rule").alias("kind")
    return counts.select("market", "column_name", kind, "match_count", "rows_affected")
