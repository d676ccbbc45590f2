"""Code and regimen patterns as anchored regular expressions.

Drug codes and merge-rule items are literals or patterns in which ``_``
stands for one character, ``%`` for any run and ``(a|b)`` for alternation;
every other character is literal. Patterns are turned into Java regular
expressions anchored at both ends, so ``Brand#1`` never matches
``Brand#12``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_code_pattern(code: Column) -> Column:
    """True when a code holds a wildcard or a complete ``(a|b)``."""
    return code.rlike(r"[_%]|\([^()]*\|[^()]*\)")


def code_regex(code: Column) -> Column:
    """Regex for a code pattern that must match the whole value, built on the JVM.

    The brackets and bars of complete ``(a|b)`` groups are set aside as control
    characters. Then every character other than a letter, digit or wildcard is
    escaped, so a lone bracket or bar stands for itself.
    """
    marked = F.regexp_replace(code, r"\((?=[^()]*\|[^()]*\))", "\x01")
    marked = F.regexp_replace(marked, "\x01([^()\x01]*)\\)", "\x01$1\x02")
    marked = F.regexp_replace(marked, "\\|(?=[^()\x01\x02]*\x02)", "\x03")
    body = F.regexp_replace(marked, "([^\\p{L}\\p{N}_%\x01\x02\x03])", r"\\$1")
    for mark, regex in (("\x01", "(?:"), ("\x02", ")"), ("\x03", "|"), ("_", "."), ("%", ".*")):
        body = F.replace(body, F.lit(mark), F.lit(regex))
    return F.concat(F.lit(r"\A(?s:"), body, F.lit(r")\z"))


def _escape_char(ch: str) -> str:
    return ch if ch.isalnum() else "\\" + ch


_SIMILAR_PART = re.compile(r"\\(?P<escaped>.)|\[(?P<negated>\^?)(?P<members>(?:\\.|[^]\\])+)\]"
                           r"|(?P<repeat>\{\d+(?:,\d*)?\}|[*+?])|(?P<operator>[%_|()])|(?P<literal>[^][{}\\])", re.S)


def similar_regex(code: str) -> str | None:
    """Java regex for a full SQL ``SIMILAR TO`` pattern over the whole value; None if it is invalid.

    ``%`` is any run and ``_`` one character; ``|``, ``()``, ``*``, ``+``, ``?``, ``{m,n}`` and
    ``[]`` with ranges and ``^`` have their usual meaning; a backslash makes the next character literal.
    """
    out, at, repeated = [], 0, True
    while at < len(code):
        part = _SIMILAR_PART.match(code, at)
        if part is None or part["repeat"] and repeated:
            return None
        at = part.end()
        if part["members"]:
            members = re.sub(r"\\(.)|([^-])", lambda m: _escape_char(m[1] or m[2]), part["members"], flags=re.S)
            out.append(f"[{part['negated']}{members}]")
        elif part["repeat"]:
            out.append(part["repeat"])
        elif part["operator"]:
            out.append({"%": ".*", "_": ".", "(": "(?:"}.get(part["operator"], part["operator"]))
        else:
            out.append(_escape_char(part["escaped"] or part["literal"]))
        # Nothing to repeat after a repeat, an opening bracket or a bar.
        repeated = bool(part["repeat"]) or part["operator"] in ("(", "|")
    regex = r"\A(?s:" + "".join(out) + ")"
    try:
        re.compile(regex)
    except re.error:
        return None
    return regex + r"\z"


def is_similar_pattern(code: str) -> bool:
    """Whether a ``SIMILAR TO`` code holds anything but literal characters."""
    return re.search(r"[][%_|*+?(){}\\]", code) is not None


def fixed_beginning(code: str, similar: bool = False) -> str:
    """Letters and digits that every value matching a code pattern starts with."""
    if similar and "|" in re.sub(r"\([^()]*\)", "", code):
        return ""
    fixed = re.match(r"[A-Za-z0-9]*", code)[0]
    may_repeat = similar and code[len(fixed):len(fixed) + 1] in tuple("*+?{")
    return fixed[:-1] if may_repeat else fixed


def item_regex(item: str) -> str:
    """Anchored regex for one list item: ``_`` one character, ``%`` any run."""
    return "^(?s:" + "".join({"_": ".", "%": ".*"}.get(ch) or _escape_char(ch) for ch in item) + ")$"


def has_item_wildcards(items: list[str]) -> bool:
    return any(("_" in it) or ("%" in it) for it in items)


def like_escape(text: Column) -> Column:
    """Escape LIKE wildcards so that the text matches itself only."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("_"), F.lit("\\_"))
    return F.replace(out, F.lit("%"), F.lit("\\%"))
