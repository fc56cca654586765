"""The lab order table: its ten columns, their declared types and checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESULT = "Result"
TEST_NAME = "Test_Name"
LAB_LOCATION = "Resulting_Lab_Location"
LAB_CODE = "Resulting_Lab_Code"
BATTERY_CODE = "Battery_Code_Ordered"
TEST_CODE = "Test_Code_Ordered"
ORDERED_AT = "Ordered_Datetime"
ORDER_NUMBER = "Order_Number"
PATIENT = "Patient_MRN"
BATTERY_NAME = "Battery_Name"

LAB_COLUMNS = [
    RESULT,
    TEST_NAME,
    LAB_LOCATION,
    LAB_CODE,
    BATTERY_CODE,
    TEST_CODE,
    ORDERED_AT,
    ORDER_NUMBER,
    PATIENT,
    BATTERY_NAME,
]

LAB_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampNTZType() if name == ORDERED_AT else T.StringType(), True)
        for name in LAB_COLUMNS
    ]
)

BASKET_KEY = [PATIENT, ORDERED_AT]

ITEMSET_SCHEMA = "items array<string>, freq bigint, support double"


class SchemaError(ValueError):
    """A table lacks a declared column or holds it under another type."""


def check_columns(df: DataFrame, schema: T.StructType = LAB_SCHEMA) -> DataFrame:
    """Fail unless every declared column is present; cast to the declared types.

    Sources such as JDBC return `timestamp` where the declared type is `timestamp_ntz`,
    so columns of a castable type are cast rather than rejected.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"missing declared columns: {', '.join(missing)}")
    return df.select(
        *[
            df[f.name] if present[f.name] == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
