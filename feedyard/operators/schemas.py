"""Handle schema drift by merging schemas into a single superset schema that preserves every column.

Field names are matched case-insensitively at every nesting level. Conflicting types are widened to:

- the widest integer type for integers, or a large enough decimal for integers and decimals;
- ``double`` for numeric types that include a floating-point type;
- ``timestamp_ntz`` in UTC for a mix of dates and timestamps;
- ``string`` for strings mixed with numeric, boolean or temporal types.

Any other combination, such as numeric with boolean or array with struct, raises an error.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedyard.functions.text import named
from feedyard.functions.times import from_epoch_micros

_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def merge_schemas(
    schemas: Iterable[StructType], *, lower_case: bool = False
) -> StructType:
    """Merge schemas, widening each column to a common type. The result is independent of input order.

    The schema with the most columns determines column order and, unless ``lower_case`` is set, name casing.
    Columns found only in other schemas are appended.
    """
    return _merge_types(list(schemas), "", lower_case)


def align_columns_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    """Return expressions that project ``df`` onto ``schema``, which must be a merged schema that includes its own."""
    return _fields(
        {
            field.name.lower(): (named(field.name), field.dataType)
            for field in df.schema
        },
        schema,
    )


def _merge_types(
    data_types: Sequence[DataType], path: str, lower_case: bool
) -> DataType:
    distinct_types = list(
        dict.fromkeys(dtype for dtype in data_types if dtype != NullType())
    ) or [StringType()]

    def all_instances_of(*classes: type) -> bool:
        return all(isinstance(dtype, classes) for dtype in distinct_types)

    def merge_nested(attribute: str) -> DataType:
        return _merge_types(
            [getattr(dtype, attribute) for dtype in distinct_types], path, lower_case
        )

    if all_instances_of(StructType):
        return _merge_structs(distinct_types, path, lower_case)
    if all_instances_of(ArrayType):
        return ArrayType(merge_nested("elementType"))
    if all_instances_of(MapType):
        return MapType(merge_nested("keyType"), merge_nested("valueType"))
    if len(distinct_types) == 1:
        return distinct_types[0]
    if all_instances_of(IntegralType):
        return max(distinct_types, key=_INTEGER_PRECISION.get)
    if all_instances_of(IntegralType, DecimalType):
        scale = max(getattr(dtype, "scale", 0) for dtype in distinct_types)
        precision = scale + max(
            _INTEGER_PRECISION.get(dtype) or dtype.precision - dtype.scale
            for dtype in distinct_types
        )
        if precision <= _MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    elif all_instances_of(NumericType):
        return DoubleType()
    elif all_instances_of(*_TEMPORAL_TYPES):
        return TimestampNTZType()
    elif StringType() in distinct_types and all_instances_of(
        StringType, NumericType, BooleanType, *_TEMPORAL_TYPES
    ):
        return StringType()
    type_names = sorted(dtype.simpleString() for dtype in distinct_types)
    raise ValueError(f"no type holds {path[1:]}, which is {' and '.join(type_names)}")


def _merge_structs(
    structs: Sequence[StructType], path: str, lower_case: bool
) -> StructType:
    fields_by_name: dict[str, list[StructField]] = {}
    for struct in sorted(
        structs, key=lambda struct: (len(struct), struct.names), reverse=True
    ):
        for field in struct:
            fields_by_name.setdefault(field.name.lower(), []).append(field)
    merged = StructType()
    for name, fields in fields_by_name.items():
        merged_type = _merge_types(
            [field.dataType for field in fields], f"{path}.{name}", lower_case
        )
        merged.add(name if lower_case else fields[0].name, merged_type)
    return merged


def _fields(
    source_fields: dict[str, tuple[Column, DataType]], schema: StructType
) -> list[Column]:
    null_field = (F.lit(None), NullType())
    return [
        _widen_column(
            *source_fields.get(field.name.lower(), null_field), field.dataType
        ).alias(field.name)
        for field in schema
    ]


def _widen_column(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Recursively convert ``value`` to ``target_type``.

    A plain cast would match struct fields by position and interpret timestamps in the session time zone.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType):
        source_fields = {
            field.name.lower(): (value[field.name], field.dataType)
            for field in source_type
        }
        return F.when(value.isNotNull(), F.struct(*_fields(source_fields, target_type)))
    if isinstance(source_type, ArrayType):
        return F.transform(
            value,
            lambda item: _widen_column(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, MapType):
        with_widened_keys = F.transform_keys(
            value,
            lambda key, _: _widen_column(key, source_type.keyType, target_type.keyType),
        )
        return F.transform_values(
            with_widened_keys,
            lambda _, item: _widen_column(
                item, source_type.valueType, target_type.valueType
            ),
        )
    return (
        from_epoch_micros(F.unix_micros(value))
        if source_type == TimestampType()
        else value
    ).cast(target_type)
