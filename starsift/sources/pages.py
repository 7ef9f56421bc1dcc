"""Parse the JSON bodies of landed API pages into typed review records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField

from starsift.schemas import RECORD

# Page states after parsing. Only OK pages have records.
OK = "ok"
EMPTY = "empty"
FAILED = "failed"
MALFORMED = "malformed"

# Fields are parsed as variants to preserve their JSON types until they are cast.
_RECORDS_TYPE = (
    f"array<struct<{', '.join(f'{name}: variant' for name in RECORD.names)}>>"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NUMBER_PATTERN = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``state`` and, for OK pages, a ``records`` array with variant fields.

    A page is FAILED if its status is not 200, MALFORMED unless its body is a single JSON object whose ``reviews``
    is an array or null, and EMPTY if ``reviews`` has no elements. Non-object elements become null records.
    """
    # Only bodies that do not match the record schema are parsed again, allowing elements of any type.
    fallback = _parse_body("array<variant>").try_cast(
        f"struct<reviews: {_RECORDS_TYPE}>"
    )
    document = F.when(
        F.col("status") == 200, F.coalesce(_parse_body(_RECORDS_TYPE), fallback)
    )
    state_sql = f"""
        CASE WHEN status IS DISTINCT FROM 200 THEN '{FAILED}' WHEN _page IS NULL THEN '{MALFORMED}'
             WHEN size(_page.reviews) > 0 THEN '{OK}' ELSE '{EMPTY}' END"""
    return pages.withColumn("_page", document).selectExpr(
        "* EXCEPT (_page)",
        f"{state_sql} AS state",
        "IF(size(_page.reviews) > 0, _page.reviews, NULL) AS records",
    )


def explode_pages(parsed_pages: DataFrame) -> DataFrame:
    """Explode :func:`parse_pages` output to one row per record. A page without records gets one row with null ``pos``.

    The page's ``product_id`` is renamed to ``requested_product``, since each record has its own. A value that cannot
    be cast becomes null without affecting the record's other fields; ``exact_stars`` is the rating before rounding
    to two decimals. ``raw`` is the record's JSON, or the page body if there is no record. Computing it reparses the
    body for every row, so select it only for the few rows that need it.
    """
    return (
        parsed_pages.withColumnRenamed("product_id", "requested_product")
        .selectExpr("* EXCEPT (records)", "posexplode_outer(records) AS (pos, _record)")
        .selectExpr(
            "*", *(f"string(_record.{name}) AS _{name}" for name in RECORD.names)
        )
        .selectExpr(
            f"* EXCEPT (body, _record, {', '.join(f'_{name}' for name in RECORD.names)})",
            *(f"{_cast_field_sql(field)} AS {field.name}" for field in RECORD),
            f"{_cast_number_sql('_stars', 'double')} AS exact_stars",
            "IF(pos IS NULL, body, get_json_object(body, '$.reviews[' || pos || ']')) AS raw",
        )
    )


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Return the typed records of all OK pages, each with its page's columns and its position ``pos``."""
    return (
        explode_pages(parse_pages(pages))
        .filter("pos IS NOT NULL")
        .drop("state", "exact_stars", "raw")
    )


def extract_record_ids(records: Column) -> Column:
    """Return the non-null ids in a page's ``records``."""
    return F.array_compact(records["id"].cast("array<string>"))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``fetch_id`` and ``page``."""
    return pages.dropDuplicates(["fetch_id", "page"])


def _parse_body(reviews_type: str) -> Column:
    """Parse the body as a struct with ``reviews`` of the given type. Return null unless it is exactly one such object.

    ``from_json`` ignores trailing content after the first value, so the body is wrapped in an envelope. The envelope
    ends with a checksum of the body, which a body that closes the envelope early cannot forge.
    """
    checksum = F.xxhash64("body")
    envelope_json = F.concat(
        F.lit('{"documents":['),
        "body",
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = (
        f"documents array<struct<reviews: {reviews_type}>>, seal long, corrupt string"
    )

    def unwrap_envelope(envelope: Column) -> Column:
        is_valid = (
            (envelope["seal"] == checksum)
            & envelope["corrupt"].isNull()
            & (F.size(envelope["documents"]) == 1)
        )
        return F.when(is_valid, envelope["documents"][0])

    return F.transform(
        F.array(F.from_json(envelope_json, schema, _STRICT_JSON)), unwrap_envelope
    )[0]


def _cast_number_sql(string_col: str, data_type: str) -> str:
    return f"try_cast(IF({string_col} RLIKE '{_NUMBER_PATTERN}', {string_col}, NULL) AS {data_type})"


def _cast_field_sql(field: StructField) -> str:
    variant_col = f"_record.{field.name}"
    string_col = f"_{field.name}"
    if field.dataType == BooleanType():
        return f"IF(schema_of_variant({variant_col}) = 'BOOLEAN', {string_col} = 'true', NULL)"
    if field.dataType != StringType():
        return _cast_number_sql(string_col, field.dataType.simpleString())
    # schema_of_variant is slow, so call it only on values that look nested or contain an exponent.
    return f"""
        CASE WHEN ascii({string_col}) IN (ascii('['), ascii('{{')) AND schema_of_variant({variant_col}) != 'STRING' THEN NULL
             WHEN ascii({string_col}) <= ascii('9') AND contains({string_col}, 'E') AND schema_of_variant({variant_col}) = 'DOUBLE'
              AND double({string_col}) % 1 = 0 THEN string(try_cast({string_col} AS decimal(38, 0)))
             ELSE {string_col} END"""
