"""Text and JSON helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtrail import schemas

# JSON insignificant white space.
JSON_SPACE = " \t\r\n"
# A JSON string literal, written with possessive quantifiers so long strings never recurse.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Strict JSON: Spark's reader also accepts single-quoted strings unless told not to.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}


def utf8_text(value: Column) -> Column:
    """Bytes (or text) as UTF-8 text, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def evaluate_once(value: Column) -> Column:
    """``value`` unchanged, but opaque to the optimizer.

    Catalyst rewrites a filter on a derived column into the expressions that derive it
    and pushes it below their projection.  For a JSON parse that means one parse per
    referenced field.  A condition on a random number that always holds (but that the
    optimizer does not fold) makes the projection non-deterministic, which keeps filters
    above it, so the parse runs once per row.
    """
    return F.when(F.rand(0) + 1.0 > 0, value)


def parse_payload(text: Column) -> Column:
    """The telemetry struct of a JSON payload; a syntax or type error sets ``_corrupt_record``."""
    return F.from_json(text, schemas.PAYLOAD, JSON_OPTIONS)


# Members whose value is text (a number gives its text), members that are numbers, and a cheap sign that a
# value may be of another type.  A quote inside a string literal is escaped, so text inside
# strings never matches.
_TEXT_MEMBERS = ("event_id", "device_id", "event_time", "replay_sent_at")
_NUMBER_MEMBERS = ("temperature_c", "location_lat", "location_lon")
_SUSPECT = (r'"(?:' + "|".join(_TEXT_MEMBERS) + r')"[ \t\r\n]*:[ \t\r\n]*[tf{\[]'
            r'|"(?:' + "|".join(_NUMBER_MEMBERS) + r')"[ \t\r\n]*:[ \t\r\n]*"')


# A flat object of the known members alone, each with a plain value of its own type.
_PLAIN_MEMBER = (r'"(?:' + "|".join(_TEXT_MEMBERS) + r')"[ \t\r\n]*+:[ \t\r\n]*+"[^"\\\[\]{}]*+"'
                 r'|"(?:' + "|".join((*_NUMBER_MEMBERS, "battery_pct")) + r')"[ \t\r\n]*+:[ \t\r\n]*+[-0-9.]++'
                 r'|"door_open"[ \t\r\n]*+:[ \t\r\n]*+(?:true|false)')
_PLAIN = r"\A\{(?:[ \t\r\n]*+(?:" + _PLAIN_MEMBER + r")[ \t\r\n]*+,?+)++\}\z"


def is_plain(text: Column) -> Column:
    """True for the usual payload: one flat object with values of the right types, as far as a single
    look over the text can tell.  Such text passes :func:`is_single_object` and has no
    :func:`has_wrong_type`, which cost far more; whether it is valid JSON is for the reader to say."""
    return text.rlike(_PLAIN)


def has_wrong_type(text: Column) -> Column:
    """True when a text member of a JSON object is a boolean, an object or an array, or a number is
    a string such as ``"NaN"``.

    The JSON reader turns any value into text when text is asked for, and reads these strings as numbers.
    So suspicious payloads are read again, by the same reader, asking for the wrong
    types: a value that it then finds has one.
    """
    def reads_as(wrong: str, found) -> Column:
        members = [f"{m} {wrong}" for m in _TEXT_MEMBERS] + [f"{m} string" for m in _NUMBER_MEMBERS]
        read = F.from_json(text, ", ".join(members), {"allowSingleQuotes": "false"})
        return F.exists(F.array(read), lambda value: F.coalesce(found(value), F.lit(False)))

    def any_text_member(value: Column) -> Column:
        return F.coalesce(*[F.when(value[m].isNotNull(), F.lit(True)) for m in _TEXT_MEMBERS])

    def quoted_number(value: Column) -> Column:  # as text, a real NaN keeps quotes that a string loses
        return F.concat_ws(" ", *[value[m] for m in _NUMBER_MEMBERS]).rlike("(^| )[+-]?(NaN|INF|Infinity)( |$)")

    wrong = (reads_as("boolean", lambda value: F.coalesce(any_text_member(value), quoted_number(value)))
             | reads_as("map<string, string>", any_text_member) | reads_as("array<string>", any_text_member))
    return F.when(text.rlike(_SUSPECT), wrong).otherwise(F.lit(False))


def is_single_object(text: Column) -> Column:
    """True when ``text`` (already accepted by the JSON reader) holds one object and nothing else.

    The reader stops after the first value, so trailing content such as a second brace
    or stray bytes goes unnoticed.  A flat object has exactly one brace pair and no
    brackets: that is the fast path.  Otherwise string literals are removed, only
    brackets are kept, and the first object must close at the last character.
    Pass text already trimmed of JSON white space.
    """
    t = text
    framed = t.startswith("{") & t.endswith("}")
    flat = ((F.instr(t, "}") == F.length(t)) & (F.instr(F.substring(t, 2, 1 << 30), "{") == 0)
            & (F.instr(t, "[") == 0))
    skeleton = F.regexp_replace(F.regexp_replace(t, JSON_STRING, ""), r"[^\[\]{}]", "")

    def step(acc: Column, ch: Column) -> Column:
        depth = acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)
        return F.struct(depth.alias("depth"), (acc["closed"] | (depth == 0)).alias("closed"),
                        (acc["extra"] | acc["closed"]).alias("extra"))

    # Referenced once, inside the branch: the walk runs only for nested payloads.
    nested_ok = F.aggregate(
        F.split(skeleton, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(False).alias("closed"), F.lit(False).alias("extra")),
        step, lambda acc: ~acc["extra"] & (acc["depth"] == 0))
    return framed & F.when(flat, F.lit(True)).otherwise(nested_ok)


def trim_json_space(text: Column) -> Column:
    return F.trim(text, F.lit(JSON_SPACE))


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text, F.lit(JSON_SPACE)) == "")
