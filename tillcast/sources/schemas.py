"""Schema definitions and validation for the five warehouse tables."""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class WarehouseError(ValueError):
    """A warehouse table is missing or does not match its declared schema."""


class NoFilesError(WarehouseError):
    """A table's directory exists but contains no data files yet."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_LONG = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_EUROS = DecimalType(12, 4)

SCHEMAS = {
    "factsales": _build_schema(
        idstore=_LONG, idproduct=_LONG, idcalendar=_LONG, receipt=_LONG, unitssold=_LONG
    ),
    "factinventory": _build_schema(idstore=_LONG, idproduct=_LONG, stockonhand=_LONG),
    "dimdate": _build_schema(id=_LONG, fulldate=DateType()),
    "dimproduct": _build_schema(
        id=_LONG,
        category=_TEXT,
        priceeur=_EUROS,
        costeur=_EUROS,
        ispricemissing=_FLAG,
        iscostmissing=_FLAG,
    ),
    "dimstore": _build_schema(
        id=_LONG, storename=_TEXT, city=_TEXT, country=_TEXT, location=_TEXT
    ),
}


def validate(
    table: str, actual_schema: StructType, untyped: Collection[str] = ()
) -> None:
    """Validate ``actual_schema`` against the declared schema, raising one error for all mismatches.

    Extra columns are allowed. Columns in ``untyped`` must be present but are not type-checked.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    untyped = {name.lower() for name in untyped}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType and field.name not in untyped:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise WarehouseError(f"Table {table}: {'; '.join(errors)}")
