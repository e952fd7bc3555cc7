"""Type-aware access to top-level JSON fields of a text column.

Decoders here need each field's JSON type: a quoted number is not a number,
``3.0`` is not an integer, ``true`` is not a string. Two JVM paths provide it:

* **Variant (main path).** ``try_parse_json`` parses the text once into a
  VARIANT, and one cast turns the object into a struct of its wanted fields
  (exact names), each still a VARIANT that keeps its JSON type:
  ``schema_of_variant`` of a field is
  STRING, BOOLEAN, VOID (JSON null), BIGINT (an integer literal that fits a
  long), DECIMAL(p,s) or DOUBLE (other numbers), OBJECT<...> or ARRAY<...>.
  A zero-fraction literal such as ``3.0`` is a DECIMAL, never BIGINT.
* **from_json (fallback).** ``try_parse_json`` rejects texts Spark's JSON
  reader still accepts: bare NaN/Infinity tokens and duplicate keys (the
  last one wins). Only for those rows the text is parsed three times - as
  raw text, as doubles and as booleans - and the kind is read off the three
  results (raw text of a bare NaN comes back quoted). The branch is lazy, so
  regular rows never pay for it.

Both paths give the same kinds, one letter per field: S string, N number,
I integer (a number that is an integer literal), B boolean, C container,
'-' missing or JSON null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
INTEGER_TEXT = r"^-?(0|[1-9][0-9]*)\z"
INTEGER_STRING = r"^[+-]?[0-9]+\z"
NUMBER_STRING = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"


def _fallback_structs(text: Column, names: Sequence[str], strict: Column) -> tuple[Column, Column, Column]:
    raw_schema = ", ".join([f"`{n}` string" for n in names] + [f"{CORRUPT} string"])
    num_schema = ", ".join(f"`{n}` double" for n in names)
    bool_schema = ", ".join(f"`{n}` boolean" for n in names)
    opts = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    lazy = strict.isNull() & text.isNotNull()
    return (F.when(lazy, F.from_json(text, raw_schema, opts)),
            F.when(lazy, F.from_json(text, num_schema, {"allowSingleQuotes": "false"})),
            F.when(lazy, F.from_json(text, bool_schema, {"allowSingleQuotes": "false"})))


# One-letter kind codes, one letter per field in the kinds column.
STRING, NUMBER, INTEGER, BOOLEAN, CONTAINER, ABSENT = "S", "N", "I", "B", "C", "-"


def _variant_kind(field: Column) -> Column:
    t = F.schema_of_variant(field)
    return (F.when(t == "STRING", F.lit(STRING))
            .when(t == "BIGINT", F.lit(INTEGER))
            .when(t.isin("DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"), F.lit(NUMBER))
            .when(t == "BOOLEAN", F.lit(BOOLEAN))
            .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(CONTAINER))
            .otherwise(F.lit(ABSENT)))


def _fallback_kind(raw: Column, num: Column, flag: Column) -> Column:
    finite = ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    is_number = num.isNotNull() & (finite | raw.startswith('"'))
    return (F.when(raw.isNull(), F.lit(ABSENT))
            .when(flag.isNotNull(), F.lit(BOOLEAN))
            .when(is_number & raw.rlike(INTEGER_TEXT), F.lit(INTEGER))
            .when(is_number, F.lit(NUMBER))
            .when(raw.startswith("{") | raw.startswith("["), F.lit(CONTAINER))
            .otherwise(F.lit(STRING)))


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before any later step.

    Catalyst substitutes a projected expression into each filter and
    projection above it that references the column. For a parsed JSON text
    that means parsing again per reference. Passing the row through a
    one-element generator (``inline``) stops that: filters are not pushed
    below a generator and projections are not merged across it, so the parse
    runs once per row. It is a narrow operator: no shuffle, no copy.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def parse_fields(df: DataFrame, text: Column, names: Sequence[str], prefix: str = "_j") -> DataFrame:
    """Add the parsed text (``{prefix}_v`` variant, fallback structs), the
    object flag ``{prefix}_object`` and the per-field kinds ``{prefix}_kind``."""
    # Parsers stop after the first value. The text is therefore parsed inside an
    # array that ends with the text's own MD5, which the text cannot hold: it is
    # one object only if that MD5 is the second element.
    end = F.md5(text)
    marked = F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]'))
    v = F.try_parse_json(marked)
    # One cast of the object to a struct of its fields (matched by exact,
    # case-sensitive name, each still a variant); null when the text is not
    # an object.
    field_struct = "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"
    with_v = (df.withColumn(f"{prefix}_text", text).withColumn(f"{prefix}_marked", marked)
              .withColumn(f"{prefix}_end", end).withColumn(f"{prefix}_v", v)
              .withColumn(f"{prefix}_f", F.try_variant_get(F.col(f"{prefix}_v"), "$[0]", field_struct)))
    tcol, vcol, fcol = F.col(f"{prefix}_text"), F.col(f"{prefix}_v"), F.col(f"{prefix}_f")
    raw, num, flag = _fallback_structs(tcol, names, vcol)
    parsed = (with_v.withColumn(f"{prefix}_raw", raw).withColumn(f"{prefix}_num", num)
              .withColumn(f"{prefix}_bool", flag))
    r = F.col(f"{prefix}_raw")
    ecol = F.col(f"{prefix}_end")
    elements = F.from_json(F.col(f"{prefix}_marked"), "array<string>", {"allowSingleQuotes": "false"})
    is_object = (F.when(vcol.isNotNull(), fcol.isNotNull() & (F.try_variant_get(vcol, "$[1]", "string") == ecol))
                 .otherwise(r.isNotNull() & (F.get(elements, F.lit(1)) == ecol)
                            & F.col(f"{prefix}_raw.{CORRUPT}").isNull() & F.ltrim(tcol).startswith("{")))
    # All kinds in one string, one letter per field: a single expression that
    # Catalyst keeps as one computed column (a struct would be inlined into
    # every field reference and recomputed there).
    kinds = F.concat(*[
        F.when(vcol.isNotNull(), _variant_kind(fcol.getField(n)))
        .otherwise(_fallback_kind(F.col(f"{prefix}_raw.`{n}`"), F.col(f"{prefix}_num.`{n}`"),
                                  F.col(f"{prefix}_bool.`{n}`")))
        for n in names])
    return computed_once(parsed.withColumn(f"{prefix}_object", F.coalesce(is_object, F.lit(False))).withColumn(
        f"{prefix}_kind", kinds))


class Fields:
    """Typed accessors over the columns added by :func:`parse_fields`."""

    def __init__(self, names: Sequence[str], prefix: str = "_j"):
        self.prefix = prefix
        self.position = {n: i + 1 for i, n in enumerate(names)}

    def _v(self) -> Column:
        return F.col(f"{self.prefix}_v")

    def kind(self, name: str) -> Column:
        return F.substring(F.col(f"{self.prefix}_kind"), self.position[name], 1)

    def _get(self, name: str, type_name: str) -> Column:
        return F.try_variant_get(F.col(f"{self.prefix}_f").getField(name), "$", type_name)

    def _raw(self, name: str) -> Column:
        return F.col(f"{self.prefix}_raw.`{name}`")

    def _num(self, name: str) -> Column:
        return F.col(f"{self.prefix}_num.`{name}`")

    def is_object(self) -> Column:
        return F.col(f"{self.prefix}_object")

    def is_string(self, name: str) -> Column:
        return self.kind(name) == STRING

    def is_number(self, name: str) -> Column:
        return self.kind(name).isin(NUMBER, INTEGER)

    def string(self, name: str) -> Column:
        """The text of a JSON string, else null."""
        return F.when(self.is_string(name), F.coalesce(self._get(name, "string"), self._raw(name)))

    def double(self, name: str) -> Column:
        """A JSON number as double (integers accepted), else null."""
        return F.when(self.is_number(name), F.coalesce(self._get(name, "double"), self._num(name)))

    def _integer(self, name: str, type_name: str) -> Column:
        return F.when(self.kind(name) == INTEGER,
                      F.coalesce(self._get(name, type_name), self._raw(name).try_cast(type_name)))

    def long(self, name: str) -> Column:
        """A JSON integer literal as bigint, else null."""
        return self._integer(name, "bigint")

    def int(self, name: str) -> Column:
        """A JSON integer literal as int (null when out of range), else null."""
        return self._integer(name, "int")

    def lax_double(self, name: str) -> Column:
        """A JSON number or a numeric string as double (NaN kept), else null."""
        text = self.string(name)
        return F.when(self.is_number(name), self.double(name)).when(
            self.is_string(name) & text.rlike(NUMBER_STRING), text.try_cast("double"))

    def lax_long(self, name: str) -> Column:
        """An integer, a number with zero fraction or an integer string as bigint, else null."""
        num = self.double(name)
        zero_fraction = F.when(~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))) & (num == F.floor(num)),
                               num.try_cast("bigint"))
        text = self.string(name)
        return (F.when(self.kind(name) == INTEGER, self.long(name))
                .when(self.kind(name) == NUMBER, zero_fraction)
                .when(self.is_string(name) & text.rlike(INTEGER_STRING), text.try_cast("bigint")))


def to_json_object(columns: Sequence[str]) -> Column:
    """A JSON object of the named columns, nulls written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
