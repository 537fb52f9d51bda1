"""Text cleansing as native Spark column expressions.

Every function here takes and returns a ``Column`` so that cleansing stays inside
the JVM and whole-stage code generation; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose presence suggests UTF-8 text that was decoded as Latin-1
# (first bytes of the two-byte UTF-8 sequences of Polish and Western letters).
MOJIBAKE_HINTS = "ĹĂÅâÃÂ"

# One run of white space: Unicode white space plus the separators U+001C..U+001F,
# which Python also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
WHITESPACE_CHAR = r"(?U)[\s\x1c-\x1f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_mojibake(c) -> Column:
    """Undo UTF-8 text that was read as Latin-1.

    Only text that holds a hint character and lies wholly inside U+0000..U+00FF is
    re-encoded to its Latin-1 bytes; those bytes replace it when they are valid UTF-8.
    Everything else (including NULL) is returned unchanged. The guard matters: Spark's
    ``encode`` fails on characters outside the target charset.
    """
    c = _col(c)
    # Hints above U+00FF can never pass the Latin-1 guard, so only the others are
    # looked for, with plain substring tests before any regular expression.
    latin1_hints = [h for h in MOJIBAKE_HINTS if ord(h) <= 0xFF]
    has_hint = c.contains(latin1_hints[0])
    for h in latin1_hints[1:]:
        has_hint = has_hint | c.contains(h)
    repairable = has_hint & ~c.rlike(r"[^\x00-\xFF]")
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(repairable, F.coalesce(decoded, c)).otherwise(c)


def collapse_whitespace(c) -> Column:
    """Turn every run of white space into one space, trim the ends, blank to NULL."""
    c = _col(c)
    return F.nullif(F.trim(F.regexp_replace(c, WHITESPACE_RUN, " ")), F.lit(""))


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Any non-letter (digit, '+', '-', space) ends a run, so ``benzyna+LPG`` becomes
    ``Benzyna+Lpg`` and ``4x4`` becomes ``4X4``. Spark's ``initcap`` alone splits on
    spaces only, so the text is cut into letter and non-letter runs first.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    per_run = F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    # ``initcap`` alone is right, and runs in generated code, unless some letter follows
    # a character that is neither a letter nor a space (``+``, ``-``, a digit, ...).
    return F.when(c.rlike(r"[^\p{L} ]\p{L}"), per_run).otherwise(F.initcap(c))


def normalize_text(c, keep_case: bool = False) -> Column:
    """Repair, collapse white space, blank to NULL and (unless ``keep_case``) title-case."""
    cleaned = collapse_whitespace(repair_mojibake(c))
    return cleaned if keep_case else title_case(cleaned)


def normalize_brand(c) -> Column:
    """Title-cased normalized text with each hyphen turned into a space.

    Spaces are not collapsed again, so a leading hyphen leaves a leading space.
    """
    return F.translate(normalize_text(c), "-", " ")


# -- the same rules as reference SQL (DuckDB), for tests --------------------------

# Unicode white space plus U+001C..U+001F, as an RE2 character class.
SQL_WHITESPACE = (
    r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"
)


def sql_repair(col: str) -> str:
    """Mojibake repair of a text column, as DuckDB SQL."""
    hints = " OR ".join(f"contains({col}, '{h}')" for h in MOJIBAKE_HINTS)
    latin1_bytes = (
        f"from_hex(array_to_string(list_transform(string_split({col}, ''), "
        f"lambda ch: printf('%02X', unicode(ch))), ''))"
    )
    return (
        f"CASE WHEN ({hints}) AND NOT regexp_matches({col}, '[^\\x{{00}}-\\x{{FF}}]') "
        f"THEN coalesce(try(decode({latin1_bytes})), {col}) ELSE {col} END"
    )


def sql_collapse(col: str) -> str:
    """White-space runs to one space, ends trimmed, blank to NULL, as DuckDB SQL."""
    return f"nullif(trim(regexp_replace({col}, '{SQL_WHITESPACE}+', ' ', 'g'), ' '), '')"


def sql_title(col: str) -> str:
    """First letter of each run of letters upper-cased, the rest lower-cased, as DuckDB SQL."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({col}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )
