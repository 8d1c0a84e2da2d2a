"""Secrets in texts: passwords, tokens and keys, by pattern and by what stands beside them.

Some strings are secrets by their form alone: a value given to a name such as ``password``,
a cloud access key id, a long run of hex digits. Others are weak candidates. ``pass: hunter22``
or forty random letters may be anything, until the other parts of a credential stand nearby.
Weak candidates are therefore joined by interval with the parts that start in their scope,
the ``REACH`` characters on either side of their own start, and are reported only if these
complete them: an access key id, or a login name together with the address it belongs to.

Parts of a text are kept in order of their start. As parts of one role never overlap and
have a least length, only a bounded number starts in a scope, and only these neighbours are
compared, however many parts a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.quality import let

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "linked")

# Group 1 is the part that must have the least length. Each pattern takes whole runs, so a
# run that is too short is passed over as a whole.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"(AKIA[A-Z0-9]+)"
HEX_RUN = r"([0-9a-f]{24,})"
LEAST = {ASSIGNED: 6, ACCESS_ID: 20, HEX_RUN: 24}

# Parts that mean nothing alone.
WEAK_SECRET = (
    r"""((?i:\b(?:pass|pwd|pw|key|auth|credential|private_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}"""
    r"|\b(?=[A-Za-z+/]{0,31}[0-9])(?=[a-z0-9+/]{0,31}[A-Z])(?=[A-Z0-9+/]{0,31}[a-z])[A-Za-z0-9+/]{32,})"
)
LOGIN_NAME = r"""((?i:\b(?:user|user_?name|login|client_?id|account)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9@._-]{2,})"""
ENDPOINT = r"""((?i:\b[a-z][a-z0-9+]{1,15}://|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9._:/-]{3,})"""

REACH = 200
SHORTEST_PART = 6
# Parts of four roles that can start on one side of a candidate.
NEIGHBOURS = 4 * (REACH // SHORTEST_PART + 1)


def pattern_spans(text: Column, pattern: str, least: int = 0) -> Column:
    """(start, end) of all matches whose group 1 has ``least`` characters, in code points."""
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), 1).alias("value"),
    )
    no_spans = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, match: Column) -> Column:
        # The text after the last match comes without one.
        start = state["at"] + F.length(match["before"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        found = F.when(F.length(match["value"]) >= least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), no_spans.alias("spans"))
    spans = F.aggregate(matches, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(no_spans)


def _as(spans: Column, role: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(role).alias("role"), s["end"].alias("end")))


def _linked(parts: Column) -> Column:
    """The weak secrets among ``parts`` (start, role, end, by start) that others in scope complete."""
    weak, access, login, endpoint = range(4)

    def completed(part: Column, at: Column) -> Column:
        near = F.slice(parts, F.greatest(at - NEIGHBOURS, F.lit(0)) + 1, F.lit(2 * NEIGHBOURS + 1))

        def beside(role: int) -> Column:
            return F.exists(near, lambda p: (p["role"] == role) & (F.abs(p["start"] - part["start"]) <= REACH))

        return (part["role"] == weak) & (beside(access) | (beside(login) & beside(endpoint)))

    return F.filter(parts, completed)


def secret_spans(text: Column) -> Column:
    """All secrets of ``text``: kind, start, end and whether the form alone gave them away.

    Places count code points from 0, ends excluded; spans are in order of their start, then of
    ``KINDS``. Spans of different kinds may overlap, but a weak candidate that overlaps a plain
    secret is not listed again. Null and empty texts hold none.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.concat(*[_as(pattern_spans(text, p, LEAST[p]), rank) for rank, p in enumerate((ASSIGNED, ACCESS_ID, HEX_RUN))])

    def with_linked(plain: Column) -> Column:
        others = (pattern_spans(text, ACCESS_ID, LEAST[ACCESS_ID]), pattern_spans(text, LOGIN_NAME), pattern_spans(text, ENDPOINT))
        parts = F.sort_array(F.concat(*[_as(s, role) for role, s in enumerate((pattern_spans(text, WEAK_SECRET), *others))]))
        new = lambda s: ~F.exists(plain, lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))
        linked = _as(F.filter(let(parts, _linked), new), KINDS.index("linked"))
        # Few texts have both a weak candidate and a name beside it; the others skip the join.
        candidate = text.rlike(WEAK_SECRET) & (text.rlike(ACCESS_ID) | (text.rlike(LOGIN_NAME) & text.rlike(ENDPOINT)))
        return F.when(candidate, F.concat(plain, linked)).otherwise(plain)

    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.transform(
        F.sort_array(let(plain, with_linked)),
        lambda s: F.struct(
            F.get(names, s["role"]).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            (s["role"] < KINDS.index("linked")).alias("by_pattern"),
        ),
    )


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``spans`` of ``secret_spans``, in place of one that is there.

    Every row is judged on its own, repeated ones too; an empty table stays empty.
    """
    return docs.withColumn("spans", secret_spans(F.col(text_col).cast("string")))
