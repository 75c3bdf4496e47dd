"""JSON document expressions.

Documents travel as text.  Every stage parses a line once into a ``VARIANT``;
Spark's variant keeps every field (nulls stay distinct from absent ones) and
renders objects with their keys sorted, so ``to_json(variant)`` is a canonical
text: key order, white space and ``\\u`` escapes do not change it, while array
order and values do.  The content hash is the MD5 of that canonical text.

All helpers return :class:`pyspark.sql.Column` objects built from built-in SQL
functions, so they stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel appended after a line before parsing.  Spark's JSON parser stops after
# the first complete value, so "{...} junk" would parse; wrapping the line as
# "[line,<sentinel>]" and requiring exactly two elements with the sentinel last
# rejects any trailing text.  Two Unicode noncharacters make a collision with
# real text practically impossible; a line that contains them is treated as
# malformed.
_SENTINEL = "﷐﷯"

# Line problems, in the order they are tested.
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
NO_KEY = "no_key"


# A variant holds numbers exactly up to 38 digits, unless they have an exponent.  Others are first
# written without one; those still longer travel as strings that start with this noncharacter.
_LONG = "\ufdd1"
_TOKEN = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+|[\s\S]'
# Where such a number may stand; digits and letters within a string, as of a checksum, don't match.
_SPECIAL = r"[:,\[]\s*-?[0-9](?:[0-9.]*[eE][-+]?[0-9]|[0-9.]{38})"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]{1,3})?$"


def _sql_str(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_path(field: str) -> str:
    """JSON path for one top-level field, safe for any field name."""
    return "$['" + field.replace("'", "\\'") + "']"


def plain_number(number: Column) -> Column:
    """A JSON number without exponent, needless zeros or loss of digits; a string if it is very long."""
    whole, fraction = F.regexp_extract(number, r"^-?([0-9]+)", 1), F.regexp_extract(number, r"\.([0-9]+)", 1)
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]\+?(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits, point = F.concat(whole, fraction), F.length(whole) + exponent
    left = F.rpad(F.substring(digits, F.lit(1), F.greatest(point, F.lit(0))), F.greatest(point, F.lit(0)), "0")
    right = F.concat(F.repeat(F.lit("0"), -point), F.substring(digits, F.greatest(point, F.lit(0)) + 1, F.length(digits)))
    left, right = F.regexp_replace(left, "^0+", ""), F.regexp_replace(right, "0+$", "")
    value = F.concat(
        F.when(number.startswith("-"), "-").otherwise(""),
        F.when(left == "", "0").otherwise(left), F.when(right == "", "").otherwise(F.concat(F.lit("."), right)),
    )
    is_long = F.length(left) + F.length(right) > 38
    return F.when(is_long, F.concat(F.lit('"' + _LONG), value, F.lit('"'))).otherwise(value)


def exact_numbers(text: Column) -> Column:
    """JSON text in which a variant can hold each number exactly; :func:`canonical` undoes the strings.

    Only texts that may hold a number with an exponent or of over 38 digits are taken apart.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    special = lambda t: t.rlike(_NUMBER) & (t.rlike("[eE]") | (F.length(t) > 38))
    exact = F.array_join(F.transform(tokens, lambda t: F.when(special(t), plain_number(t)).otherwise(t)), "")
    return F.when(text.rlike(_SPECIAL), exact).otherwise(text)


def wrapped_parse(line: Column, exact: bool = True) -> Column:
    """Parse ``[line,<sentinel>]``; null when the text is not JSON at all.

    Without ``exact``, which is faster, long numbers may lose digits; the line is as valid either way.
    """
    text = exact_numbers(line) if exact else line
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _SENTINEL + '"]')))


def doc_from_wrapped(wrapped: Column) -> Column:
    """The document part of :func:`wrapped_parse`, as a variant."""
    return F.variant_get(wrapped, "$[0]", "variant")


def line_problem(
    line: Column, wrapped: Column, id_field: str | Column = "id", doc: Column | None = None
) -> Column:
    """First problem of a dump line, or null for a valid line; ``doc`` is its document, if at hand.

    ``blank``: empty or only white space; ``malformed``: not JSON, or a JSON value
    followed by other text; ``not_object``: valid JSON that is not an object;
    ``no_key``: an object whose id field is absent or null.
    """
    # Two elements, the second one ours; looking for a third copies nothing of the document.
    sentinel_ok = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)
    ends_there = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    well_formed = wrapped.isNotNull() & sentinel_ok & ends_there & ~line.contains(_SENTINEL)
    is_object = line.rlike(r"^\s*\{")
    return (
        F.when(line.rlike(r"^\s*$"), F.lit(BLANK))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit(MALFORMED))
        .when(~is_object, F.lit(NOT_OBJECT))
        .when(key_of(doc_from_wrapped(wrapped) if doc is None else doc, id_field).isNull(), F.lit(NO_KEY))
    )


def key_of(doc: Column, id_field: str | Column = "id") -> Column:
    """Business key: the top-level id field as text (numbers in JSON text form)."""
    if isinstance(id_field, str):
        return F.replace(F.try_variant_get(doc, field_path(id_field), "string"), F.lit(_LONG), F.lit(""))
    path = F.concat(F.lit("$['"), F.replace(id_field, F.lit("'"), F.lit("\\'")), F.lit("']"))
    return F.try_variant_get(doc, path, "string")


def exact_key(line: Column, doc: Column, id_field: str) -> Column:
    """:func:`key_of`, with a number exactly as the line writes it.

    A variant holds the number's value but not its text (``12.50``, ``1e3``), so that text
    is taken from the line: from the field's occurrence with the value that the variant holds.
    """
    value = F.try_variant_get(doc, field_path(id_field), "variant")
    pattern = '"' + re.escape(id_field) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    written = F.filter(
        F.regexp_extract_all(line, F.lit(pattern), F.lit(1)),
        lambda text: text.try_cast("double") == F.try_variant_get(value, "$", "double"),
    )
    key = key_of(doc, id_field)
    is_number = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|BIGINT)") | key.rlike("^[0-9.-]{39}")
    return F.when(is_number, F.coalesce(F.try_element_at(written, F.lit(-1)), key)).otherwise(key)


def canonical(doc: Column) -> Column:
    """Canonical JSON text of a variant document (keys sorted, no white space)."""
    return canonical_json(F.to_json(doc))


def canonical_json(text: Column) -> Column:
    """Canonical JSON text, from the text that ``to_json`` gives for a variant.

    Whole numbers written with an exponent come out of the variant as ``10.0``; they are
    shortened to ``10`` like every other whole number, outside of strings only.
    """
    text = F.when(text.contains(_LONG), F.regexp_replace(text, f'"{_LONG}([0-9.-]+)"', "$1")).otherwise(text)
    shortened = F.regexp_replace(text, r'("(?:[^"\\]|\\.)*+")|(?<![0-9.])(-?[0-9]+)\.0(?![0-9eE])', "$1$2")
    # Plain searches find the few texts that may hold such a number much faster than a pattern does.
    return F.when(text.contains(".0,") | text.contains(".0}") | text.contains(".0]"), shortened).otherwise(text)


def content_hash(canonical_text: Column) -> Column:
    """32 lower-case hex digits identifying the document's JSON value."""
    return F.md5(canonical_text)


def canonical_text(text: Column) -> Column:
    """Canonical form of stored JSON text."""
    return canonical(F.try_parse_json(exact_numbers(text)))


def falsy_sql(x: str) -> str:
    """SQL predicate: a variant value is null, '', 0, false, [] or {}."""
    return (
        f"({x} IS NULL OR to_json({x}) IN ('null', '\"\"', 'false', '[]', '{{}}') "
        f"OR to_json({x}) RLIKE '^-?0(\\\\.0+)?([eE][-+]?[0-9]+)?$')"
    )


def summary_sql(element: str, fields: tuple[str, ...]) -> str:
    """SQL expression: a variant object with only the truthy ``fields`` of ``element``."""
    pairs = ", ".join(f"'{f}', try_variant_get({element}, '$.{f}', 'variant')" for f in fields)
    return f"to_variant_object(map_filter(map({pairs}), (k, x) -> NOT {falsy_sql('x')}))"


def summaries_sql(doc: str, array_field: str, fields: tuple[str, ...]) -> str:
    """SQL expression: array<variant> of summaries over ``doc.array_field``."""
    return (
        f"transform(try_variant_get({doc}, '$.{array_field}', 'array<variant>'), "
        f"e -> {summary_sql('e', fields)})"
    )
