"""Strict reading of landed JSON documents.

``try_parse_json`` rejects duplicate keys and bad syntax but stops reading after
the first value, so ``{"a": 1} x`` would pass.  A record is accepted only when
it starts with ``{`` and wrapping it as ``[record]`` and ``[record, 0]`` gives
arrays of exactly one and two elements: any text after the object breaks one
of the two wrappers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document(text: Column) -> Column:
    """The record as a VARIANT, or NULL when it is not exactly one JSON object
    without repeated keys."""
    one = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    two = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    is_object = text.rlike(r"^\s*\{")
    single = one.isNotNull() & F.try_variant_get(one, "$[1]", "variant").isNull()
    paired = (F.try_variant_get(two, "$[1]", "int") == 0) & F.try_variant_get(two, "$[2]", "variant").isNull()
    return F.when(is_object & single & paired, F.try_variant_get(one, "$[0]", "variant"))


def _number_as_written(record: Column, key: str) -> Column:
    """Text of the number that the record itself (not an object inside it) holds under ``key``.

    Strings other than the key are dropped first, so that brackets count only as
    structure; the text is then cut at the key, and a piece belongs to the record
    where one bracket is open before it."""
    bare = F.regexp_replace(record, rf'("{key}"(?=\s*:))|"[^"\\]*+(?:\\.[^"\\]*+)*+"', "$1")
    start = F.struct(F.lit(0).alias("open"), F.lit(None).cast("string").alias("text"))

    def step(state: Column, piece: Column) -> Column:
        opened = F.regexp_count(piece, F.lit(r"[\[{]")) - F.regexp_count(piece, F.lit(r"[\]}]"))
        number = F.regexp_extract(piece, r"^-?[0-9][0-9.eE+-]*", 0)
        return F.struct((state["open"] + opened).alias("open"),
                        F.when((state["open"] == 1) & (number != ""), number).otherwise(state["text"]).alias("text"))

    return F.aggregate(F.split(bare, rf'"{key}"\s*:\s*'), start, step)["text"]


def text_value(doc: Column, key: str, record: Column) -> Column:
    """Value of ``key`` (exact case) as text: strings as is, numbers and
    booleans as their JSON text, absent or null as NULL.

    A parsed number has lost its spelling (2.50, 1e2), so it is read from the ``record``."""
    value = F.try_variant_get(doc, f"$.{key}", "string")
    is_number = F.schema_of_variant(F.try_variant_get(doc, f"$.{key}", "variant")).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    written = F.when(record.rlike(rf'"{key}"\s*:\s*-?[0-9]') & is_number, _number_as_written(record, key))
    return F.coalesce(written, value)


def flag_value(doc: Column, key: str) -> tuple[Column, Column]:
    """(flag, readable) for a yes/no key.

    The variant-to-boolean conversion gives exactly the accepted forms: JSON
    booleans as is, numbers true unless 0, and the text spellings true, t,
    yes, y, 1 / false, f, no, n, 0 ignoring case and surrounding spaces.  An
    absent key or JSON null gives NULL and counts as readable; anything else
    (other text, lists, objects) is unreadable.
    """
    value = F.try_variant_get(doc, f"$.{key}", "boolean")
    raw = F.try_variant_get(doc, f"$.{key}", "variant")
    readable = value.isNotNull() | raw.isNull() | F.is_variant_null(raw)
    return value, readable
