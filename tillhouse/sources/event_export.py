"""Ingestion of tracker export files: one JSON event per line, some of which may be malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ordered import with_window_columns
from tillhouse.sources.raw import SourceError
from tillhouse.sources.schemas import CART_ITEM_SCHEMA, TRACKER_EVENT_SCHEMA
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import Table

_LINE_KEY_COLUMNS = ["file_name", "line_id"]
_CORRUPT_RECORD_COLUMN = "_misfit"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the files in ``path``, numbered from 1 per file. Large files are read in multiple splits.

    ``file_name`` is the full path, since exports in different directories often have the same name.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("json_text"),
    )
    numbered = with_window_columns(
        lines, ["file_name"], ["part", "position"], totals={"line_id": F.lit(1)}
    )
    return numbered.select("line_id", "file_name", "json_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's ``json_text`` into an ``event`` column, or set a rejection ``reason`` if it is invalid.

    A valid line is exactly one JSON object with a ``mongo_id``, whose known fields are null or match their declared
    types. Integers are accepted in string fields. Unknown fields are ignored.
    """
    text = F.col("json_text")
    typed = F.col("typed")
    raw = F.col("raw")
    # Spark coerces any JSON value to a string, so parse again as variants to keep the JSON types of string fields.
    parse_results = F.struct(
        F.from_json(
            text,
            StructType([*TRACKER_EVENT_SCHEMA]).add(_CORRUPT_RECORD_COLUMN, "string"),
            _JSON_OPTIONS,
        ).alias("typed"),
        F.from_json(text, _with_variant_values(TRACKER_EVENT_SCHEMA)).alias("raw"),
    )
    cart_strings_valid = F.forall(
        raw.cart_products, lambda item: _has_valid_string_fields(item, CART_ITEM_SCHEMA)
    )
    reason = (
        F.when(text.isNull() | ~text.rlike(r"\S"), "empty line")
        .when(~_is_single_json_object(text), "not one JSON object")
        .when(
            typed[_CORRUPT_RECORD_COLUMN].isNotNull()
            | ~_has_valid_string_fields(raw, TRACKER_EVENT_SCHEMA)
            | ~cart_strings_valid,
            "wrong type",
        )
        .when(typed.mongo_id.isNull(), "no mongo_id")
    )
    validated = lines.select("*", F.inline(F.array(parse_results))).withColumn(
        "reason", reason
    )
    event = F.when(F.isnull("reason"), typed.dropFields(_CORRUPT_RECORD_COLUMN))
    return validated.select(*lines.columns, event.alias("event"), "reason")


def ingest(lines: DataFrame, events: Table, quarantine: Table) -> None:
    """Append valid events to ``events``, and invalid lines with their rejection reason to ``quarantine``.

    Lines are keyed by file and line number. Previously loaded lines are skipped, so ingestion is idempotent, even
    after a run that failed between the two writes. Files may be appended to, but if a previously loaded line has
    changed, ``SourceError`` is raised and neither table is modified.
    """
    with scratch_scope():
        audit_cols = {
            "line_hash": F.xxhash64("json_text"),
            "json_text": F.when(F.isnotnull("reason"), F.col("json_text")),
        }
        parsed = materialize(parse_lines(lines).withColumns(audit_cols))
        if loaded := [
            table.read().select(*_LINE_KEY_COLUMNS, "line_hash")
            for table in (events, quarantine)
            if table.exists()
        ]:
            parsed = _filter_new_lines(parsed, union_all(loaded))
        events.append(
            parsed.filter("reason IS NULL").select(
                *_LINE_KEY_COLUMNS, "line_hash", "event.*"
            )
        )
        quarantine.append(
            parsed.filter("reason IS NOT NULL").select(
                *_LINE_KEY_COLUMNS, "line_hash", "json_text", "reason"
            )
        )


def _filter_new_lines(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    loaded_hashes = semi_join(loaded, parsed, "file_name").withColumnRenamed(
        "line_hash", "loaded_hash"
    )
    new_or_changed = materialize(
        parsed.join(loaded_hashes, _LINE_KEY_COLUMNS, "left").filter(
            "NOT line_hash <=> loaded_hash"
        )
    )
    if (
        changed := new_or_changed.filter("loaded_hash IS NOT NULL")
        .select(*_LINE_KEY_COLUMNS)
        .first()
    ):
        raise SourceError(
            f"Line {changed.line_id} of {changed.file_name} has changed since it was loaded"
        )
    return new_or_changed


def _is_single_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object with no trailing content.

    Spark ignores anything after the first JSON value, so the text is wrapped in an array, followed by a sentinel
    that it cannot contain. The sentinel is the second element only if nothing follows the first value.
    """
    sentinel = F.concat(F.lit("#"), F.md5(text))
    second_element = F.get_json_object(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')), "$[1]"
    )
    return text.rlike(r'\A\s*\{\s*["}]') & second_element.eqNullSafe(sentinel)


def _with_variant_values(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_values(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_with_variant_values(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else VariantType()
    )


def _has_valid_string_fields(record: Column, schema: StructType) -> Column:
    """Check that every declared string field in a struct of variants is missing, null, a string or an integer."""
    variant_types = [
        F.schema_of_variant(record[field.name])
        for field in schema
        if isinstance(field.dataType, StringType)
    ]
    return F.concat_ws("", *variant_types).rlike(
        r"\A(STRING|VOID|BIGINT|DECIMAL\((19|[23][0-9]),0\))*\z"
    )
