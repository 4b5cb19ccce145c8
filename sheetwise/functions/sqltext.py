"""Routing keywords and SQL extraction from model replies, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwise.functions.parsing import strip_ws

# Words that send a question to SQL when found as plain substrings of the
# lower-cased question, in the order they are tested.
SQL_KEYWORDS = ["count", "total", "sum", "average", "avg", "max", "min", "top", "highest", "lowest",
                "how many", "all", "most", "least"]

SQL_FENCE = r"(?ims)^```[ \t]*sql[ \t]*\r?\n(.*?)^```"
ANY_FENCE = r"(?ms)^```[^\n]*\n(.*?)^```"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route(question) -> Column:
    """``invalid`` for null or blank, ``sql`` when a keyword occurs, else ``vector``."""
    q = _col(question)
    blank = q.isNull() | (strip_ws(q) == "")
    return F.when(blank, "invalid").when(first_keyword(q).isNotNull(), "sql").otherwise("vector")


def first_keyword(question) -> Column:
    """The first keyword, in list order, contained in the lower-cased question."""
    lowered = F.lower(_col(question))
    expr = F.lit(None).cast("string")
    for word in reversed(SQL_KEYWORDS):
        expr = F.when(lowered.contains(word), F.lit(word)).otherwise(expr)
    return expr


def extract_fence(reply) -> Column:
    """First ``sql`` fence, else first fence, else the whole reply; trimmed, one trailing ``;`` dropped."""
    r = _col(reply)
    body = (F.when(r.rlike(SQL_FENCE), F.regexp_extract(r, SQL_FENCE, 1))
            .when(r.rlike(ANY_FENCE), F.regexp_extract(r, ANY_FENCE, 1))
            .otherwise(r))
    return strip_ws(F.regexp_replace(strip_ws(body), r";$", ""))


def _flatten_lines(text: Column, comment_prefixes: list[str]) -> Column:
    lines = F.transform(F.split(text, "\n"), lambda line: strip_ws(line))
    kept = F.filter(lines, lambda line: (line != "") & ~F.exists(
        F.array(*[F.lit(p) for p in comment_prefixes]), lambda p: line.startswith(p)))
    return strip_ws(F.substring_index(F.array_join(kept, " "), ";", 1))


def extract_flatten(reply) -> Column:
    """Drop fence markers, blank and comment lines; join with spaces; cut at the first ``;``."""
    text = F.replace(F.replace(_col(reply), F.lit("```sql"), F.lit("")), F.lit("```"), F.lit(""))
    return _flatten_lines(text, ["--", "#"])


def extract_leading_fence(reply) -> Column:
    """For replies opening with an ``sql`` fence take the last such fence; then flatten."""
    t = strip_ws(_col(reply))
    body = F.when(t.startswith("```sql"),
                  F.substring_index(F.substring_index(t, "```sql", -1), "```", 1)).otherwise(t)
    return _flatten_lines(body, ["--"])
