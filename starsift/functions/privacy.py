"""Regex rules for detecting and redacting PII in text. Names and postal addresses are not covered."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RedactionRule:
    """A rule that replaces each match of ``pattern`` with ``[kind]``.

    ``telltale`` is a character class used as a cheap prefilter: every match must contain at least one of its
    characters, so other texts are skipped. ``anchor`` excludes positions where a leftmost match cannot start.
    """

    kind: str
    pattern: str
    telltale: str = r"\s\S"
    anchor: str = ""

    def replace(self, text: Column) -> Column:
        return F.regexp_replace(text, self.anchor + self.pattern, f"[{self.kind}]")

    def remove(self, text: Column) -> Column:
        return F.regexp_replace(text, self.anchor + self.pattern, " ")

    def count(self, text: Column) -> Column:
        return F.regexp_count(text, F.lit(self.anchor + self.pattern))


# Rules for email addresses, phone numbers, card numbers and IPv4 addresses, applied in that order.
# The email anchor keeps matching linear-time on long runs of letters, e.g. in languages written without spaces.
EMAIL = RedactionRule(
    "EMAIL",
    r"[\p{L}0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "@",
    anchor=r"(?:\G|(?<![\p{L}0-9._%+-]))",
)
PHONE = RedactionRule(
    "PHONE", r"\+[0-9]{1,3} ?\(?[0-9]{3}\)? ?[0-9]{3}[- ]?[0-9]{4}", "+"
)
CARD = RedactionRule("CARD", r"[0-9]{4}(?:[ -]?[0-9]{4}){3}", "0-9")
IP = RedactionRule("IP", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", "0-9")
REDACTION_RULES = (EMAIL, PHONE, CARD, IP)


def may_match(text: Column, rules: Sequence[RedactionRule] = REDACTION_RULES) -> Column:
    """Return whether the text passes the rules' prefilter. False means that no rule can match."""
    return text.rlike(
        "[" + "".join(dict.fromkeys(rule.telltale for rule in rules)) + "]"
    )


def redact(text: Column, rules: Sequence[RedactionRule] = REDACTION_RULES) -> Column:
    """Redact the text by applying each rule to the output of the previous one."""
    return F.when(
        may_match(text, rules), _build_redaction_stages(text, rules)[-1]
    ).otherwise(text)


def match_counts(
    text: Column, rules: Sequence[RedactionRule] = REDACTION_RULES
) -> Column:
    """Return an array with the number of replacements :func:`redact` makes for each rule."""
    counts = (
        (
            F.when(may_match(rule_input, [rule]), rule.count(rule_input)).otherwise(0)
            if rule_input is text
            else rule.count(rule_input)
        )
        for rule, rule_input in zip(
            rules, _build_redaction_stages(text, rules)[:-1], strict=True
        )
    )
    return F.when(may_match(text, rules), F.array(*counts)).otherwise(
        F.array_repeat(F.lit(0), len(rules))
    )


def _build_redaction_stages(
    text: Column, rules: Sequence[RedactionRule]
) -> list[Column]:
    """Return the original text followed by the output of each rule.

    The first rule, by default the expensive email regex, has its own prefilter.
    """
    first_rule, *remaining_rules = rules
    stages = [
        text,
        F.when(may_match(text, [first_rule]), first_rule.replace(text)).otherwise(text),
    ]
    for rule in remaining_rules:
        stages.append(rule.replace(stages[-1]))
    return stages
