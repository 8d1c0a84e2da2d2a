"""String cleaning expressions. All are native Column expressions, so they stay inside
whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c, fmt: str) -> Column:
    """Zone-free timestamp parsed from text by ``fmt``; null when the text does not
    fit. The parse runs in the session zone and converts straight back, so the wall
    clock is kept as written."""
    return F.try_to_timestamp(col_(c), F.lit(fmt)).cast("timestamp_ntz")


def trim_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def norm_key(c) -> Column:
    """Comparison form of a name: lower case without surrounding white space."""
    return F.lower(trim_ws(c))


def is_digits(c) -> Column:
    """True when the value is one or more ASCII digits (null stays null)."""
    return col_(c).rlike(r"^[0-9]+$")


def clean_state(c) -> Column:
    """Trimmed state, with any spelling of 'israeli' replaced by 'Israel'."""
    return F.when(norm_key(c) == "israeli", F.lit("Israel")).otherwise(trim_ws(c))


def is_israeli(c) -> Column:
    return norm_key(c) == "israeli"


def drop_first_char(c) -> Column:
    return F.substring(col_(c), F.lit(2), F.lit(1 << 30))


def area_code(phone) -> Column:
    """Phone text up to and including its first hyphen, or '' when it has none."""
    p = col_(phone)
    pos = F.instr(p, "-")
    return F.when(pos > 0, F.substring(p, F.lit(1), pos)).otherwise(F.lit(""))


def phone_number(phone) -> Column:
    """Phone text after its first hyphen, with every hyphen removed."""
    p = col_(phone)
    pos = F.instr(p, "-")
    rest = F.when(pos > 0, F.substring(p, pos + 1, F.lit(1 << 30))).otherwise(p)
    return F.regexp_replace(rest, "-", "")


def email_domain(email) -> Column:
    """Lower-cased text after the first '@'."""
    e = col_(email)
    return F.lower(F.substring(e, F.instr(e, "@") + 1, F.lit(1 << 30)))


def email_is_valid(email) -> Column:
    """Ignoring case: anything, '@', anything, ending '.com'. Spaces are allowed; null fails."""
    e = col_(email)
    return F.coalesce(F.lower(e).like("%@%.com"), F.lit(False))


def parse_amount(value, scale: int = 6):
    """Split a call's value text into (is_sell, is_dollar, amount).

    The value is trimmed; a '-' anywhere means a sell and a '$' anywhere means money.
    What is left after removing '-', '$' and spaces must be a positive number, else the
    amount is null; so it is where it has more digits than the type. Returns three Columns.
    """
    v = trim_ws(value)
    is_sell = v.contains("-")
    is_dollar = v.contains("$")
    body = F.regexp_replace(v, r"[-$ ]", "")
    amount = F.when(is_positive_number(body), body.try_cast(f"decimal(24,{scale})"))
    return is_sell, is_dollar, amount


def is_positive_number(text: Column) -> Column:
    """Judged by the digits, so it holds for numbers of any size."""
    return text.rlike(r"^[0-9]*\.?[0-9]+$|^[0-9]+\.$") & text.rlike("[1-9]")


def value_shape(value) -> Column:
    """Shape of a call's value text: dollar_buy, share_buy, dollar_sell, share_sell, empty, invalid."""
    v = trim_ws(value)
    is_sell, is_dollar, _ = parse_amount(value)
    kind = F.concat(
        F.when(is_dollar, F.lit("dollar_")).otherwise(F.lit("share_")),
        F.when(is_sell, F.lit("sell")).otherwise(F.lit("buy")),
    )
    return (
        F.when(v.isNull() | (v == ""), F.lit("empty"))
        .when(~is_positive_number(F.regexp_replace(v, r"[-$ ]", "")), F.lit("invalid"))
        .otherwise(kind)
    )


def strip_to_number(c, rule: str) -> Column:
    """Read a number out of coded text.

    rule 'minutes': '12.5 minutes' -> 12.5
    rule 'c_code':  'c_20_3' -> 20.3 (drop 'c_', read '_' as a decimal point)
    rule 'log':     'log200_5' -> 2005 (drop 'log' and '_')
    """
    x = col_(c)
    if rule == "minutes":
        s = F.regexp_replace(x, "minutes", "")
    elif rule == "c_code":
        s = F.regexp_replace(F.regexp_replace(x, "^c_", ""), "_", ".")
    elif rule == "log":
        s = F.regexp_replace(F.regexp_replace(x, "log", ""), "_", "")
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return F.trim(s).try_cast("double")


def category_stem(c) -> Column:
    """Browser family: drop the last '_' token, then underscores and digits.

    'chrome_79_1' -> 'chrome'; a value without '_' becomes ''.
    """
    parts = F.split(col_(c), "_")
    head = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    joined = F.array_join(head, "_")
    return F.regexp_replace(joined, "[_0-9]", "")


def recode(c, mapping: dict) -> Column:
    """Map values through a literal dictionary; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_(c))
