"""Raw feed lines to typed post records, with a reason for every bad line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.schemas import STATUS

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "maxNestingDepth": "1000000"}
_PARSE_OPTIONS = _JSON_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Fields that no post lacks.
NEEDED = ("id", "id_str", "user")

# Reasons in the order they are tested; 'ok' is a valid post.
REASONS = ("not_json", "not_object", "bad_type", "missing_field", "ok")


def parsed_line(line: Column, layout: T.StructType = STATUS) -> Column:
    """The line parsed with the declared layout (type errors set ``_corrupt_record``)."""
    schema = T.StructType(layout.fields + [T.StructField("_corrupt_record", T.StringType())])
    return F.from_json(line, schema, _PARSE_OPTIONS)


def _with_raw_texts(dtype: T.DataType) -> T.DataType:
    """The same layout with every text field left as it stands in the line."""
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_with_raw_texts(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _with_raw_texts(f.dataType)) for f in dtype.fields])
    return dtype


def _texts_are_text(value: Column, dtype: T.DataType) -> Column | None:
    """Whether all text fields below ``value`` hold text or nothing; None if there are none."""
    if isinstance(dtype, T.VariantType):
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
    if isinstance(dtype, T.ArrayType):
        inner = _texts_are_text(F.lit(None), dtype.elementType)
        if inner is None:
            return None
        return F.coalesce(F.forall(value, lambda x: _texts_are_text(x, dtype.elementType)), F.lit(True))
    if isinstance(dtype, T.StructType):
        found = [_texts_are_text(value[f.name], f.dataType) for f in dtype.fields]
        found = [c for c in found if c is not None]
        return reduce(lambda a, b: a & b, found) if found else None
    return None


def _raw_layout(layout: T.StructType) -> T.ArrayType:
    """A list of two records: the line, and one that closes the list."""
    return T.ArrayType(T.StructType(_with_raw_texts(layout).fields + [T.StructField("_end", T.LongType())]))


def raw_line(line: Column, layout: T.StructType = STATUS) -> Column:
    """The line's texts as they stand, in a list that ends with the line's hash.

    The post parser ignores whatever follows the first value of a line. Here the
    hash is in second place only if the line is exactly one record or null.
    """
    closed = F.concat(F.lit("["), line, F.lit(',{"_end":'), F.xxhash64(line).cast("string"), F.lit("}]"))
    return F.from_json(closed, _raw_layout(layout), _JSON_OPTIONS)


def line_reason(line: Column, parsed: Column, raw: Column, layout: T.StructType = STATUS,
                needed: tuple[str, ...] = NEEDED) -> Column:
    """'not_json', 'not_object', 'bad_type', 'missing_field' or 'ok' for one line.

    ``parsed`` and ``raw`` are the line as read by ``parsed_line`` and ``raw_line``.
    The first is too lenient by itself, as it turns numbers and objects into text. A
    repeated field name counts as JSON; the last one holds. Only lines that aren't
    one record are read again, to tell other JSON values from broken ones.
    """
    record = F.get(raw, F.lit(0))
    single = (F.size(raw) == 2) & (F.get(raw, F.lit(1))["_end"] == F.xxhash64(line))
    end = F.xxhash64(line).cast("string")
    other = F.concat(F.lit("["), line, F.lit(","), end, F.lit("]"))
    is_json = (F.json_array_length(other) == 2) & (F.get_json_object(other, "$[1]") == end)
    refused = parsed.isNull() | parsed["_corrupt_record"].isNotNull()
    missing = reduce(lambda a, b: a | b, [parsed[name].isNull() for name in needed])
    return (F.when(~F.coalesce(single, F.lit(False)),
                   F.when(F.coalesce(is_json, F.lit(False)), F.lit("not_object")).otherwise(F.lit("not_json")))
            .when(record.isNull(), F.lit("not_object"))
            .when(refused | ~_texts_are_text(record, _raw_layout(layout).elementType), F.lit("bad_type"))
            .when(missing, F.lit("missing_field"))
            .otherwise(F.lit("ok")))


def parse_lines(lines: DataFrame, line: str, layout: T.StructType, needed: tuple[str, ...], out: str) -> DataFrame:
    """Add ``reason`` and column ``out`` (the record in its layout, null unless the reason is 'ok').

    A record is good when it fits the layout and none of the ``needed`` fields is null.
    """
    with_parsed = lines.withColumns({"_p": parsed_line(F.col(line), layout), "_raw": raw_line(F.col(line), layout)})
    reason = line_reason(F.col(line), F.col("_p"), F.col("_raw"), layout, needed)
    record = F.struct(*[F.col("_p")[f.name].alias(f.name) for f in layout.fields])
    return (with_parsed.withColumn("reason", reason)
            .withColumn(out, F.when(F.col("reason") == "ok", record))
            .drop("_p", "_raw"))


def parse_feed_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` and ``post`` (the typed record, null unless the reason is 'ok')."""
    return parse_lines(lines, line, STATUS, NEEDED, "post")
