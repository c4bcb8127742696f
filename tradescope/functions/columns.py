"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside the JVM and
stays in whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string in single or double quotes with backslash escapes, or the text up to the next one.
_LITERAL_PIECE = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^'"]++"""
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def parent_folder(path: Column) -> Column:
    """Folder of a path: everything before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def last_segment(path: Column) -> Column:
    """Last '/'-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def short_type(type_name: Column) -> Column:
    """Dotted class name 'a.b.C' shortened to 'a.C'; a name without a dot is unchanged."""
    return F.when(
        type_name.contains("."),
        F.concat(F.substring_index(type_name, ".", 1), F.lit("."), F.substring_index(type_name, ".", -1)),
    ).otherwise(type_name)


def python_literal_to_json(text: Column) -> Column:
    """Rewrite a Python literal (tuples, lists, dicts, None) as JSON text.

    The text is cut into quoted strings and the pieces between them. Only the
    pieces are rewritten, so names that contain '(' or 'None' survive. Strings
    keep their quotes, single or double, both of which Spark's JSON reader
    accepts. Nothing is evaluated.
    """

    def outside(piece: Column) -> Column:
        json = F.translate(piece, "()", "[]")
        for word, meaning in (("None", "null"), ("True", "true"), ("False", "false")):
            json = F.replace(json, F.lit(word), F.lit(meaning))
        return F.when(piece.contains("nan"), F.regexp_replace(json, r"\bnan\b", "NaN")).otherwise(json)

    def quoted(piece: Column) -> Column:
        escaped = F.regexp_replace(piece, r"(?<!\\)((?:\\\\)*)\\x", r"$1\\u00")
        return F.when(piece.contains("\\x"), escaped).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(_LITERAL_PIECE), 0)
    rewritten = F.transform(pieces, lambda p: F.when(p.startswith("'") | p.startswith('"'), quoted(p)).otherwise(outside(p)))
    return F.when(text.contains("'") | text.contains('"'), F.array_join(rewritten, "")).otherwise(outside(text))


def json_object(body: Column) -> Column:
    """The fields of a JSON object as texts, or null if the body is anything but one valid object.

    Bare NaN and Infinity count as numbers, and keys may repeat. The body is
    parsed inside another object, since text after its end would be ignored
    otherwise.
    """
    wrapped = F.concat(F.lit('{"body":'), body, F.lit("}"))
    parsed = F.from_json(wrapped, "map<string,map<string,string>>", {"allowSingleQuotes": "false"})
    # A body that closes its object early would add fields to the outer one.
    return F.when(F.size(parsed) == 1, F.try_element_at(parsed, F.lit("body")))


def integral_field(body: Column, field: str) -> Column:
    """Integer value of a top-level field of a JSON object, or null if absent or not an integral number."""
    value = F.from_json(body, f"`{field}` double")[field]
    return F.when(value == F.floor(value), value.try_cast("int"))


def cell_number(cell: Column) -> Column:
    """A stats.csv cell as a double: 'nan' or empty give null, 'True'/'False' give 1/0."""
    trimmed = F.trim(cell)
    return (
        F.when(cell.isNull() | (trimmed == "") | (F.lower(trimmed) == "nan"), F.lit(None).cast("double"))
        .when(trimmed == "True", F.lit(1.0))
        .when(trimmed == "False", F.lit(0.0))
        .otherwise(trimmed.try_cast("double"))
    )


def cell_flag(cell: Column) -> Column:
    """A stats.csv cell as a boolean: 'True' is true, 'False' false, anything else null."""
    trimmed = F.trim(cell)
    return F.when(trimmed == "True", F.lit(True)).when(trimmed == "False", F.lit(False))


def step_or_null(step: Column) -> Column:
    """A world step with the 'did not happen' sentinels (negative values) turned into null."""
    return F.when(step >= 0, step.cast("int"))


def relative_time(step: Column, n_steps: Column) -> Column:
    """step / n_steps as a double; null for a null step and 0.0 when the world has no steps."""
    return F.when(step.isNull(), F.lit(None).cast("double")).when(n_steps == 0, F.lit(0.0)).otherwise(
        F.try_divide(step.cast("double"), n_steps.cast("double"))
    )


def numbers_in(text: Column) -> Column:
    """Every number written in a text, in order, as an array of doubles."""
    return F.transform(F.regexp_extract_all(text, F.lit(_NUMBER), 0), lambda x: x.try_cast("double"))


def least_number(text: Column) -> Column:
    """The least number written anywhere in a text (for example a nested list), or null."""
    return F.array_min(numbers_in(text))


def nan_to_null(value: Column) -> Column:
    """NaN as SQL null; other values unchanged."""
    return F.when(~F.isnan(value), value)


def text_list(literal: Column) -> Column:
    """A Python list literal of strings as array<string>."""
    return F.from_json(python_literal_to_json(literal), "array<string>")
