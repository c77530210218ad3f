"""Object keys and JSON serialization, parsing and validation for raw records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from talekin.schemas import RECORD_SCHEMA, Columns, to_ddl

WORKS_PREFIX = "works/"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Spark's JSON parser rejects type mismatches in numeric and boolean fields, but coerces any value to a string
# and parses dates leniently. String and date fields are therefore read without conversion and validated afterwards.
PARSED_RECORD_SCHEMA = {
    name: {"string": "variant", "date": "string"}.get(dtype, dtype)
    for name, dtype in RECORD_SCHEMA.items()
}
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def key_from_id(work_id: Column) -> Column:
    return F.concat(F.lit(WORKS_PREFIX), work_id.cast("string"), F.lit(".json"))


def id_from_key(key: Column | str) -> Column:
    """Extract the work id from an object key like 'works/123.json', or return null if the key does not match."""
    return F.regexp_extract(
        key, rf"\A{WORKS_PREFIX}([0-9]{{1,18}})\.json\z", 1
    ).try_cast("bigint")


def write_id() -> Column:
    """Return a SHA-256 digest of a write's key, timestamp and body. Only exact duplicates share a digest."""
    return F.expr(
        "unhex(sha2(concat_ws(':', unix_micros(last_modified), length(object_key), object_key, body), 256))"
    )


def record_to_json() -> Column:
    """Serialize the record columns to a JSON object, keeping null fields and formatting dates as YYYY-MM-DD."""
    return F.to_json(
        F.struct(*RECORD_SCHEMA),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )


def parse_json_object(body: Column, schema: Columns) -> Column:
    """Parse `body` into a struct, returning null unless it is exactly one JSON object that matches `schema`.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is
    wrapped in a single-element array followed by a checksum field (`seal`) that the body cannot forge.
    A matching checksum confirms that the parser consumed the whole body.
    """
    checksum = F.xxhash64(body)
    wrapped = F.concat(
        F.lit('{"items":['),
        body,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{to_ddl(schema)}>>, seal bigint, broken string",
        _STRICT_JSON_OPTIONS,
    )
    valid = F.filter(
        F.array(parsed),
        lambda x: x.broken.isNull() & (x.seal == checksum) & (F.size(x["items"]) == 1),
    )
    return F.get(F.get(valid, 0)["items"], 0)


def record_fields_sql(parsed_col: str) -> list[str]:
    """Return SQL expressions that cast each field of a PARSED_RECORD_SCHEMA struct to its declared type."""
    return [
        f"try_cast({parsed_col}.{name} AS {dtype}) AS {name}"
        for name, dtype in RECORD_SCHEMA.items()
    ]


def has_invalid_field(parsed_col: str) -> Column:
    """Flag parsed records with a non-string value in a string field, or a date that is not a valid YYYY-MM-DD date."""
    checks_by_type = {
        "string": "schema_of_variant({value}) NOT IN ('STRING', 'VOID')",
        "date": "{value} IS NOT NULL AND (NOT {value} RLIKE r'{day}' OR try_cast({value} AS date) IS NULL)",
    }
    field_checks = {
        f"{parsed_col}.{name}": checks_by_type[dtype]
        for name, dtype in RECORD_SCHEMA.items()
        if dtype in checks_by_type
    }
    return F.expr(
        " OR ".join(
            check.format(value=field, day=_ISO_DATE_PATTERN)
            for field, check in field_checks.items()
        )
    )
