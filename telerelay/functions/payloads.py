"""Classification of JSON object bodies by one top-level numeric field.

A body gets the first status that applies:

``null_body``   the text is ``null`` in any letter case (a deleted object);
``malformed``   the text is not exactly one strict JSON value (RFC 8259),
                optionally surrounded by white space;
``not_object``  the value is not an object;
``missing``     no top-level member has exactly the field's name;
``null_field``  the member is JSON ``null``;
``not_numeric`` the member is a string, boolean, array or object;
``ok``          the member is a number.

Parsing uses Spark's variant type.  Its parser stops after the first complete
value, so trailing text would pass unnoticed; the body is therefore parsed as
the member of a one-key object, ``{"a": body}``, and validated as the only
element of an array, ``[body]``.  Any text that is not exactly one value
breaks at least one of the two wrappers: after the first value the object
wrapper accepts only ``,`` or ``}`` and the array wrapper only ``,`` or ``]``,
and a ``,`` cannot be followed by something both accept.  With repeated
member names the last one counts (``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telerelay.functions.binding import bind

STATUSES = ("ok", "null_field", "null_body", "malformed", "not_object", "missing", "not_numeric")
RELAYED_STATUSES = ("ok", "null_field")
ERROR_STATUSES = ("null_body", "malformed", "not_object", "missing", "not_numeric")

_JSON_WS = " \t\n\r"
_NUMERIC_SCHEMA = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
# A negative zero written without an exponent (-0, -0.0, ...) parses to an
# exact decimal zero and loses its sign; rewritten as -0e0 it parses as the
# double -0.0.  Only complete number tokens are touched.
_NEGATIVE_ZERO = r"(?<=[\[:,\s])-0(?:\.0+)?(?=[\s,\]}])"


def wrapped_document(value: Column) -> Column:
    """Variant ``{"a": <body>}``; null when the body is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit('{"a":'), value, F.lit("}")))


def _single_value(value: Column) -> Column:
    # A streaming token count; nothing is built.
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))


def path_safe(field: str) -> bool:
    """Whether a member name can be written as a quoted variant path step."""
    return "\\" not in field and ("'" not in field or '"' not in field)


def field_path(field: str) -> str:
    """Variant path of a top-level member of the wrapped body."""
    if "'" not in field:
        return f"$.a['{field}']"
    if '"' not in field:
        return f'$.a["{field}"]'
    raise ValueError(f"field name cannot hold both quote characters: {field!r}")


def is_null_text(value: Column) -> Column:
    """Whether a body is the text ``null`` in any letter case, which marks a deleted object."""
    return (F.length(value) == 4) & (F.lower(value) == F.lit("null"))


def is_number(member: Column) -> Column:
    """Whether a variant holds a JSON number."""
    return F.regexp_like(F.schema_of_variant(member), F.lit(_NUMERIC_SCHEMA))


def _status(value: Column, unparsed: Column, member: Column) -> Column:
    is_object = F.startswith(F.ltrim(value, F.lit(_JSON_WS)), F.lit("{"))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(is_null_text(value), F.lit("null_body"))
        .when(unparsed | ~_single_value(value), F.lit("malformed"))
        .when(~is_object, F.lit("not_object"))
        .when(member.isNull(), F.lit("missing"))
        .when(F.is_variant_null(member), F.lit("null_field"))
        .when(is_number(member), F.lit("ok"))
        .otherwise(F.lit("not_numeric"))
    )


def _member(doc: Column, field: str | Column, known_fields=None) -> Column:
    """The top-level member named ``field`` of a wrapped document.

    For a field held in a column, ``known_fields`` (the names that column
    can take) turns the lookup into constant-path lookups; without it the
    object's members are read as a map.
    """
    if isinstance(field, str):
        if path_safe(field):
            return F.try_variant_get(doc, field_path(field), "variant")
        field = F.lit(field)
    if known_fields is not None and all(path_safe(name) for name in known_fields):
        out = None
        for name in known_fields:
            lookup = F.try_variant_get(doc, field_path(name), "variant")
            out = F.when(field == F.lit(name), lookup) if out is None else out.when(field == F.lit(name), lookup)
        return out if out is not None else F.lit(None).cast("variant")
    members = F.try_variant_get(doc, "$.a", "map<string,variant>")
    return F.try_element_at(members, field)


def body_status(value: Column, field: str | Column) -> Column:
    """Status of a JSON body (string column) as a single expression.

    Fine for a projection of its own; when the status feeds further
    expressions or filters, use :func:`with_body_status`, which parses once.
    """
    doc = wrapped_document(value)
    return _status(value, doc.isNull(), _member(doc, field))


def with_body_status(
    df: DataFrame,
    field: str | Column,
    when: Column | None = None,
    value: str = "value",
    status: str = "status",
    number: str = "number",
    document: str | None = None,
    known_fields=None,
    with_number: bool = True,
) -> DataFrame:
    """Add the body ``status`` and the field as a double (``number``).

    ``field`` is a literal name or a column holding one.  Rows where
    ``when`` is false get null for both and are never parsed.  ``number``
    is the member's number for ``ok`` (a written ``-0`` keeps its sign) and
    0.0 for ``null_field``.  Each body is parsed once (twice when the
    single-value check runs, a third time only for zeros written with a
    minus sign), and the parse results are bound as columns so later
    filters never re-evaluate them.  ``document`` names a column already
    holding :func:`wrapped_document` of the value, to parse only once when
    several fields of one body are classified.  With ``with_number=False``
    only the status is added (a generator always runs, so an unused number
    would still be computed).

    Spark fixes the duplicate-member setting into the parse when the plan is
    analysed, so the session is configured here, before the plan is built.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.col(value)
    if document is None:
        doc = wrapped_document(v)
        if when is not None:
            doc = F.when(when, doc)
        staged = bind(df, _doc=doc)
    else:
        staged = df.withColumn("_doc", F.col(document))
    d = F.col("_doc")
    # The document itself is not needed past this point, so it is not carried.
    staged = bind(staged, _member=_member(d, field, known_fields), _parsed=d.isNotNull())
    member = F.col("_member")
    st = _status(v, ~F.col("_parsed"), member)
    if when is not None:
        st = F.when(F.coalesce(when, F.lit(False)), st)
    if not with_number:
        return bind(staged, **{status: st}).drop("_doc", "_member", "_parsed")
    staged = bind(staged, **{status: st, "_number": F.try_variant_get(member, "$", "double")})
    rewritten = wrapped_document(F.regexp_replace(v, F.lit(_NEGATIVE_ZERO), F.lit("-0e0")))
    signed_zero = F.try_variant_get(_member(rewritten, field, known_fields), "$", "double")
    n = F.col("_number")
    ok_number = F.when((n == 0) & (F.instr(v, "-0") > 0), signed_zero).otherwise(n)
    value_number = (
        F.when(F.col(status) == F.lit("ok"), ok_number)
        .when(F.col(status) == F.lit("null_field"), F.lit(0.0).cast("double"))
    )
    return bind(staged, **{number: value_number}).drop("_doc", "_member", "_parsed", "_number")
