"""SPDX licence expressions, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, and what they allow."""

import re
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score per license family, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION = {
    "public-domain": 0.0,
    "apache": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "mit": 0.2,
    "zlib": 0.2,
    "cc-by": 0.3,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}

# SPDX identifiers that do not start with their family name.
_FAMILY_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}

# Linking exceptions let other code link to the work, so strong copyleft is scored as weak copyleft.
_LINKING_EXCEPTION = re.compile("classpath|gcc|linking|llvm|syscall")
_STRONG_COPYLEFT = {"gpl", "agpl"}

_NAMES_PATTERN = "|".join(
    sorted([*RESTRICTION, *_FAMILY_ALIASES], key=len, reverse=True)
)
_FAMILY = re.compile(f"({_NAMES_PATTERN})v?(?![a-z])")
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class LicenseTerms(NamedTuple):
    """An expression's license families, the restriction score of its most permissive option, and its postfix form."""

    labels: frozenset[str]
    restriction: float
    expression: str = ""


def family_of(identifier: str) -> str:
    """Return the license family of a lower-case SPDX identifier, or ``unknown``."""
    match = _FAMILY.match(identifier)
    return _FAMILY_ALIASES.get(match[1], match[1]) if match else UNKNOWN


def to_postfix(text: str, start: int = 0) -> list[str]:
    """Convert the expression at offset ``start`` of lower-case ``text`` to postfix using the shunting-yard algorithm.

    Parsing stops at the end of the line or at the first unexpected token, such as a comment terminator. Raises
    ValueError if the expression is incomplete at that point.
    """
    output = []
    operator_stack = []
    depth = 0
    expect_operand = True
    for token in _tokenize(text, start):
        if expect_operand:
            if token == "(":
                operator_stack.append(token)
                depth += 1
            elif token == ")" or token in _PRECEDENCE:
                break
            else:
                output.append(token)
                expect_operand = False
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(text: str, start: int = 0) -> LicenseTerms:
    """Evaluate the expression at offset ``start`` of lower-case ``text``; malformed input evaluates to ``unknown``.

    ``or`` takes the lower restriction score and ``and`` the higher. ``with`` lowers the score of strong copyleft if
    the exception allows linking. An exception can only apply to a single license, not a compound expression.
    """
    unknown_terms = LicenseTerms(frozenset([UNKNOWN]), RESTRICTION[UNKNOWN])
    try:
        postfix = to_postfix(text, start)
    except ValueError:
        return unknown_terms
    families, restrictions = [], []
    for i, token in enumerate(postfix):
        if token == "with":
            license_id, exception_id = postfix[i - 2 : i]
            if license_id in _PRECEDENCE or exception_id in _PRECEDENCE:
                return unknown_terms
            del families[-1], restrictions[-1]
            if families[-1] in _STRONG_COPYLEFT and _LINKING_EXCEPTION.search(
                exception_id
            ):
                restrictions[-1] = RESTRICTION["lgpl"]
        elif token in _PRECEDENCE:
            restrictions[-2:] = [(min if token == "or" else max)(restrictions[-2:])]
        else:
            families.append(family_of(token))
            restrictions.append(RESTRICTION[families[-1]])
    return LicenseTerms(frozenset(families), restrictions[0], " ".join(postfix))


def _tokenize(text: str, start: int) -> Iterator[str]:
    while match := _TOKEN.match(text, start):
        yield match[1]
        start = match.end()
