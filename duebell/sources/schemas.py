"""Schemas for the twelve source tables, the filled hold history and the change log.

Only ``id`` columns are unique and non-null. All other columns are nullable, tables without an
``id`` may contain duplicate rows, and foreign keys may reference missing records.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from duebell.errors import SchemaMismatchError

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "record_metadata": _build_schema(
        id=BIGINT,
        record_type_code=STRING,
        record_num=BIGINT,
        record_last_updated_gmt=TIMESTAMP,
    ),
    "patron_record": _build_schema(id=BIGINT, owed_amt=DecimalType(30, 6)),
    "patron_view": _build_schema(id=BIGINT, record_num=BIGINT, barcode=STRING),
    "patron_record_phone": _build_schema(
        patron_record_id=BIGINT, patron_record_phone_type_id=INT, phone_number=STRING
    ),
    "item_record": _build_schema(id=BIGINT, item_status_code=STRING),
    "item_record_property": _build_schema(item_record_id=BIGINT, barcode=STRING),
    "bib_record_item_record_link": _build_schema(
        bib_record_id=BIGINT, item_record_id=BIGINT, bibs_display_order=INT
    ),
    "checkout": _build_schema(
        patron_record_id=BIGINT,
        item_record_id=BIGINT,
        due_gmt=TIMESTAMP,
        loanrule_code_num=INT,
        renewal_count=INT,
        checkout_gmt=TIMESTAMP,
    ),
    "hold_request": _build_schema(
        id=BIGINT,
        patron_record_id=BIGINT,
        record_id=BIGINT,
        status=STRING,
        pickup_location_code=STRING,
        placed_gmt=TIMESTAMP,
    ),
    "subfield": _build_schema(
        record_id=BIGINT, marc_tag=STRING, tag=STRING, content=STRING
    ),
    "varfield": _build_schema(
        record_id=BIGINT,
        varfield_type_code=STRING,
        marc_tag=STRING,
        field_content=STRING,
    ),
    "varfield_view": _build_schema(
        record_type_code=STRING,
        record_num=BIGINT,
        varfield_type_code=STRING,
        field_content=STRING,
    ),
}

# Row-level change data capture (CDC) log. Events hold the new values, or only the key for deletes.
CHANGE_LOG_TABLE = "row_change"
ALL_SCHEMAS = SCHEMAS | {
    "filled_hold": _build_schema(
        id=BIGINT,
        patron_record_id=BIGINT,
        record_id=BIGINT,
        pickup_location_code=STRING,
        placed_gmt=TIMESTAMP,
        shelved_gmt=TIMESTAMP,
    ),
    CHANGE_LOG_TABLE: _build_schema(
        id=BIGINT,
        commit_no=BIGINT,
        committed_gmt=TIMESTAMP,
        table_name=STRING,
        operation=STRING,
        record_id=BIGINT,
        hold_id=BIGINT,
        item_record_id=BIGINT,
        patron_record_id=BIGINT,
        due_gmt=TIMESTAMP,
        loanrule_code_num=INT,
        renewal_count=INT,
        checkout_gmt=TIMESTAMP,
        status=STRING,
        pickup_location_code=STRING,
        placed_gmt=TIMESTAMP,
        item_status_code=STRING,
        owed_amt=DecimalType(30, 6),
        record_type_code=STRING,
        record_num=BIGINT,
        record_last_updated_gmt=TIMESTAMP,
    ),
}


def check_schema(
    table: str,
    actual_schema: StructType,
    is_compatible: Callable[[DataType, DataType], bool] = eq,
) -> None:
    """Validate ``actual_schema`` against the declared schema of ``table``, ignoring extra columns.

    Raises ``SchemaMismatchError`` if a column is missing or has an incompatible type.
    ``is_compatible`` receives a column's actual and expected types, in that order.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    mismatches = []
    for field in ALL_SCHEMAS[table]:
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif not is_compatible(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            mismatches.append(f"{field.name} is {actual}, not {expected}")
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
