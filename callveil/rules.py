"""Regex rules for detecting PII in text."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from callveil.settings import resolve_entity_types
from callveil.vocabulary import ENTITY_TYPES

_ASCII_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"

# Matches an escape, a character class, a group opener, the start of a `{0,n}` quantifier, or any other character.
_TOKEN = re.compile(r"\\.|\[(?:\\.|[^\[\]\\])+\]|\((?:\?[isu]*:)?|\{0|.", re.DOTALL)
_OPTIONAL_QUANTIFIERS = ("?", "*", "{0")

# Most sentences lack these characters, which makes them a cheap prefilter for patterns that require them.
DIGIT = "[0-9]"
_PREFILTER_PATTERNS = (DIGIT, "@", "/", "-")


@dataclass(frozen=True)
class Rule:
    """A detection pattern for one entity type.

    `regex` must not use lookaround. Group 2 captures the PII and must be outside all other groups and alternations;
    the rest of a match, such as the cue in group 1, is not redacted. `\\b` is an ASCII word boundary.
    """

    entity_type: str
    regex: str

    def __post_init__(self) -> None:
        self._value_start()

    @property
    def exact_pattern(self) -> str:
        """The regex with everything before the value in a new group 1, which makes the value group 3.

        Word boundaries are expanded to lookarounds because `\\b` differs between Java versions. These are slow, so
        the pattern starts with a lookahead for the screening pattern.
        """
        tokens = [
            _ASCII_BOUNDARY if token == r"\b" else token
            for token in _TOKEN.findall(self.regex)
        ]
        start = self._value_start()
        return "".join(
            [f"(?={self.screening_pattern})(", *tokens[:start], ")", *tokens[start:]]
        )

    @property
    def screening_pattern(self) -> str:
        """A cheaper prefilter without word boundaries or capture groups that matches wherever the regex does."""
        return "".join(
            "(?:" if token == "(" else token
            for token in _TOKEN.findall(self.regex)
            if token != r"\b"
        )

    @property
    def clues(self) -> frozenset[str]:
        """Prefilter characters that every match must contain, or none if undetermined. `DIGIT` means any digit."""
        tokens = _TOKEN.findall(self.regex)
        if "[" in tokens:
            return frozenset()
        group_stack = [[set()]]
        for token, next_token in pairwise([*tokens, ""]):
            if token.startswith("("):
                group_stack.append([set()])
            elif token == "|":
                group_stack[-1].append(set())
            else:
                required_tokens = (
                    set.intersection(*group_stack.pop()) if token == ")" else {token}
                )
                if next_token not in _OPTIONAL_QUANTIFIERS:
                    group_stack[-1][-1] |= required_tokens
        return frozenset(_PREFILTER_PATTERNS).intersection(*group_stack[0])

    def _value_start(self) -> int:
        """Return the index of the token that opens group 2. Reject regex structures that would redact the wrong text."""
        depth, captures, has_alternatives = 0, [], False
        for index, (token, next_token) in enumerate(
            pairwise([*_TOKEN.findall(self.regex), ""])
        ):
            if (token, next_token) == ("(", "?"):
                raise ValueError(
                    f"the rule for {self.entity_type} may use only the groups (...), (?:...) and (?i:...)"
                )
            if token == "(":
                captures.append((index, depth))
            has_alternatives |= token == "|" and depth == 0
            depth += token.startswith("(") - (token == ")")
        if has_alternatives or len(captures) < 2 or captures[1][1] > 0:
            raise ValueError(
                f"the rule for {self.entity_type} needs a group 2 outside other groups and alternatives"
            )
        return captures[1][0]


def load_rules(table: DataFrame) -> tuple[Rule, ...]:
    """Load rules from an `(entity_type, regex)` table, sorted by entity type.

    Rules are configuration and are embedded in the query plan. They are interpreted, so codegen size limits do not
    restrict the number of rules.
    """
    columns = table.select("entity_type", "regex").toArrow().to_pydict()
    if not columns["regex"]:
        raise ValueError("the rule table is empty, so every call would look clean")
    return tuple(Rule(*row) for row in sorted(zip(*columns.values())))


def select_rules(
    rules: Sequence[Rule], entity_types: str | Iterable[str]
) -> tuple[Rule, ...]:
    """Return the rules for the given entity types, or all rules if every type is selected."""
    selected_types = resolve_entity_types(entity_types)
    if selected_types == ENTITY_TYPES:
        return tuple(rules)
    missing_types = set(selected_types) - {rule.entity_type for rule in rules}
    if missing_types:
        raise ValueError(f"no rule finds {sorted(missing_types)}")
    return tuple(rule for rule in rules if rule.entity_type in selected_types)
