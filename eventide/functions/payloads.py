"""Message payloads: bytes to text, JSON to typed columns and back.

Decoding follows the permissive rule of the message topics: fields are matched
by exact, case-sensitive name; a field that is absent, JSON null or of another
type becomes null; extra fields are ignored; a null or unparseable payload
gives a row of nulls. Everything here is a built-in Spark expression, so it is
evaluated inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Value schemas of the JSON topics of the message log, as Spark DDL.
TOPIC_SCHEMAS: dict[str, str] = {
    "web_logs": ("ip string, user_agent string, path string, method string, "
                 "status_code int, response_time_ms int, timestamp double"),
    "security_logs": "source_ip string, event_type string, user string, event_timestamp bigint",
    "payments": "transaction_id string, user_id bigint, amount double, timestamp bigint",
    "sales_events": ("order_id string, product_id int, quantity int, unit_price double, "
                     "timestamp bigint"),
    "page_events": "page_url string, user_id string, event_timestamp bigint",
    "clickstream": "user_id bigint, product_id string, timestamp bigint",
    "orders": "order_id string, user_id bigint, total_amount double, order_timestamp bigint",
    "payments_join": ("payment_id string, order_id string, payment_method string, "
                      "payment_timestamp bigint"),
    "live_transactions": ("transaction_id string, amount double, hour_of_day int, "
                          "is_foreign_transaction int, timestamp bigint"),
    "furniture_orders": ("order_id string, customer_id bigint, furniture string, color string, "
                         "price int, ts bigint"),
    "employee_data": ("emp_id string, employee_name string, department string, state string, "
                      "salary int, age int, bonus int, ts bigint, new boolean"),
    "department_metadata": "location string",
}


def schema_of(ddl: str | StructType) -> StructType:
    """A StructType from a DDL string (or the StructType itself)."""
    return ddl if isinstance(ddl, StructType) else StructType.fromDDL(ddl)


def payload_text(column: str | Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(col.cast("string"))


def with_json_object(df: DataFrame, text: Column, name: str, barrier: bool = True) -> DataFrame:
    """Add ``name``: the text as a one-element array (a variant) if it is exactly one JSON object, else null.

    The brackets turn text after the object into an error, and a second value
    into a second element. The value passes through ``explode``, which filters cannot
    pass: Spark would otherwise move a filter on a field below the parse and
    copy the parse into it, once for every use of the field. Continuous streams do not
    know ``explode``; they do without the ``barrier``.
    """
    parsed = F.col(name)
    single = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    is_object = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant")).startswith("OBJECT")
    df = df.withColumn(name, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    others = [F.col(c) for c in df.columns if c != name]
    whole = F.when(single & is_object, parsed)
    return df.select(*others, (F.explode(F.array(whole)) if barrier else whole).alias(name))


def json_field(parsed: Column, name: str) -> Column:
    """A field of a :func:`with_json_object` value, by its exact name, as a variant."""
    return F.try_variant_get(parsed, f"$[0]['{name}']", "variant")


def decode_json(df: DataFrame, schema: str | StructType, column: str = "payload",
                keep: list[str] | None = None, barrier: bool = True) -> DataFrame:
    """Replace a payload column by the typed fields of its JSON value.

    ``keep`` names columns of ``df`` (such as envelope fields) to carry along
    in front of the decoded fields.
    """
    struct_type = schema_of(schema)
    carried = [F.col(c) for c in (keep or [])]
    parsed = with_json_object(df.select(*carried, payload_text(column).alias("_text")), F.col("_text"), "_value", barrier)
    return parsed.select(*carried, *[_typed(json_field(F.col("_value"), f.name), f.dataType.simpleString())
                                     .alias(f.name) for f in struct_type.fields])


def typed_fields(value: str | Column, schema: str | StructType) -> list[Column]:
    """The typed fields of a parsed JSON object (a variant)."""
    held = F.col(value) if isinstance(value, str) else value
    return [_typed(F.try_variant_get(held, f"$['{f.name}']", "variant"), f.dataType.simpleString()).alias(f.name)
            for f in schema_of(schema).fields]


def encode_json(columns: list[str]) -> Column:
    """One compact JSON object of the columns per row, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def json_value_type(value: Column) -> Column:
    """Type name of a parsed JSON value held as a variant ('STRING', 'BIGINT', ...)."""
    return F.schema_of_variant(value)


def json_value_kind(value: Column) -> Column:
    """What a parsed JSON value is: string, integer, decimal, boolean, null, object or array.

    An integer is written without fraction and exponent. One of 19 to 38 digits is held as a decimal
    without places; longer ones count as decimal.
    """
    kind = json_value_type(value)
    return (F.when((kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)"), "integer")
            .when((kind == "DOUBLE") | kind.startswith("DECIMAL"), "decimal").when(kind == "VOID", "null")
            .otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0))))


def _field_type_ok(value: Column, data_type: str) -> Column:
    """Whether a JSON value (as a variant) has the type a schema field needs."""
    kind = json_value_type(value)
    if data_type in ("int", "integer"):
        return (kind == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull()
    if data_type in ("bigint", "long"):
        return (kind == "BIGINT") & F.try_variant_get(value, "$", "bigint").isNotNull()
    if data_type == "double":
        return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    if data_type == "boolean":
        return kind == "BOOLEAN"
    return kind == "STRING"


def _typed(value: Column, data_type: str) -> Column:
    """A JSON value in a field's type; null if it is of another type."""
    return F.when(_field_type_ok(value, data_type), F.try_variant_get(value, "$", data_type))


def classify_payloads(df: DataFrame, schemas: dict[str, str | StructType],
                      topic: str = "topic", payload: str = "payload",
                      status: str = "status", passed_on: str | None = None) -> DataFrame:
    """Add the status of each JSON payload against the schema of its topic, and as ``passed_on`` its parsed object.

    'null' for a null payload, 'not_utf8' for bytes that are not UTF-8,
    'malformed' unless the text is exactly one JSON object, 'mismatch' when a
    schema field is missing under its exact name, JSON null or mistyped, else
    'ok'; topics without a schema get 'unknown_topic'. Extra fields are allowed.

    Each payload is parsed once; the type checks read the parsed value.
    """
    structs = {t: schema_of(ddl) for t, ddl in schemas.items()}
    text = F.col(payload).cast("string")
    parsed = with_json_object(df.withColumn("_valid", F.is_valid_utf8(text)), F.when(F.col("_valid"), text), "_parsed")
    by_topic = None
    for name, st in structs.items():
        ok = F.lit(True)
        for field in st.fields:
            value = json_field(F.col("_parsed"), field.name)
            ok = ok & F.coalesce(_field_type_ok(value, field.dataType.simpleString()),
                                 F.lit(False))
        branch = F.when(ok, F.lit("ok")).otherwise(F.lit("mismatch"))
        by_topic = (F.when(F.col(topic) == name, branch) if by_topic is None
                   else by_topic.when(F.col(topic) == name, branch))
    by_topic = by_topic.otherwise(F.lit("unknown_topic"))
    result = (F.when(F.col(payload).isNull(), F.lit("null"))
              .when(~F.col("_valid"), F.lit("not_utf8"))
              .when(F.col("_parsed").isNull(), F.lit("malformed"))
              .otherwise(by_topic))
    parsed = parsed.withColumn(status, result)
    if passed_on is not None:
        parsed = parsed.withColumn(passed_on, F.try_variant_get("_parsed", "$[0]", "variant"))
    return parsed.drop("_valid", "_parsed")
