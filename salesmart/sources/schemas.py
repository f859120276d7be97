"""The declared schemas of the source tables and marts, and schema validation for incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesmart.functions.amounts import MONEY

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_PRICE, _FLAG = DecimalType(19, 4), BooleanType()

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SALES_SCHEMAS = {
    "order_header": _build_schema(
        order_id=_ID, order_date=_TIME, customer_id=_ID, territory_id=_ID
    ),
    "order_detail": _build_schema(
        order_id=_ID,
        line_id=_ID,
        product_id=_ID,
        order_qty=_INT,
        unit_price=_PRICE,
        unit_price_discount=_PRICE,
        line_total=MONEY,
        modified_date=_TIME,
    ),
    "product": _build_schema(
        product_id=_ID,
        product_name=_TEXT,
        product_number=_TEXT,
        color=_TEXT,
        list_price=_PRICE,
        product_class=_TEXT,
        product_style=_TEXT,
        subcategory_id=_ID,
    ),
    "product_subcategory": _build_schema(
        subcategory_id=_ID, category_id=_ID, subcategory_name=_TEXT
    ),
    "product_category": _build_schema(category_id=_ID, category_name=_TEXT),
    "territory": _build_schema(
        territory_id=_ID,
        territory_name=_TEXT,
        country_region_code=_TEXT,
        territory_group=_TEXT,
    ),
}

SCHEMAS = {
    **SALES_SCHEMAS,
    "categorizer_reply": _build_schema(
        request_text=_TEXT, attempt=_INT, status_code=_INT, reply_body=_TEXT
    ),
    "loyalty_enrolment": _build_schema(
        customer_id=_ID, enrolled_date=DateType(), is_random=_FLAG, is_member=_FLAG
    ),
}

MART_SCHEMAS = {
    "vw_fact_sales": _build_schema(
        order_id=_ID,
        line_id=_ID,
        customer_id=_ID,
        territory_id=_ID,
        product_id=_ID,
        order_date=DateType(),
        order_qty=_INT,
        unit_price=_PRICE,
        unit_price_discount=_PRICE,
        revenue=MONEY,
        product_name=_TEXT,
        product_category=_TEXT,
        territory_name=_TEXT,
        territory_group=_TEXT,
    ),
    "vw_dim_product": _build_schema(
        product_id=_ID,
        product_name=_TEXT,
        product_number=_TEXT,
        color=_TEXT,
        list_price=_PRICE,
        product_subcategory=_TEXT,
        product_category=_TEXT,
    ),
    "vw_dim_territory": SALES_SCHEMAS["territory"],
}


class SchemaMismatch(ValueError):
    """A declared column is missing from a source, or has a type that cannot be cast safely."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types.

    Extra columns are dropped and narrower types are widened. Missing columns and unsafe casts
    raise ``SchemaMismatch``, which lists every offending column.
    """
    expected_schema = SCHEMAS[table]
    if df.schema.simpleString() == expected_schema.simpleString():
        return df
    check_schema(df.schema, table)
    return df.select(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in expected_schema
        )
    )


def check_schema(schema: StructType, table: str, file_path: str | None = None) -> None:
    """Raise ``SchemaMismatch`` unless ``schema`` has every declared column of ``table`` in a compatible type."""
    actual_types = {field.name.lower(): field.dataType for field in schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _can_upcast(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(
            f"Table {table}: {'; '.join(errors)}"
            + (f" in {file_path}" if file_path else "")
        )


def _can_upcast(source_type: DataType, target_type: DataType) -> bool:
    if source_type in _INTEGER_DIGITS and target_type in _INTEGER_DIGITS:
        return _INTEGER_DIGITS[source_type] <= _INTEGER_DIGITS[target_type]
    if source_type in _INTEGER_DIGITS:
        source_type = DecimalType(_INTEGER_DIGITS[source_type], 0)
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        integer_digits_fit = (
            source_type.precision - source_type.scale
            <= target_type.precision - target_type.scale
        )
        return integer_digits_fit and source_type.scale <= target_type.scale
    return source_type == target_type or (source_type, target_type) == (
        DateType(),
        _TIME,
    )
