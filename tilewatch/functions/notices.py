"""Result notices: building them (as the matcher publishes) and reading them back
(as a consumer receives them).

A published notice carries ``MessageAttributes`` of ``{"DataType", "StringValue"}``;
delivered copies usually carry ``{"Type", "Value"}`` instead.  The file list is
a JSON array inside a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _attr(value: Column) -> Column:
    return F.struct(F.lit("String").alias("DataType"), value.alias("StringValue"))


def success_attributes(source_files, output_path) -> Column:
    """JSON text of a success notice's attributes: source_files, s3_output_path, status."""
    sf = F.col(source_files) if isinstance(source_files, str) else source_files
    op = F.col(output_path) if isinstance(output_path, str) else output_path
    return F.to_json(F.struct(_attr(F.to_json(sf)).alias("source_files"),
                              _attr(op).alias("s3_output_path"),
                              _attr(F.lit("succeeded")).alias("status")))


def failure_attributes(source_files, error) -> Column:
    """JSON text of a failure notice's attributes: source_files, status, error."""
    sf = F.col(source_files) if isinstance(source_files, str) else source_files
    er = F.col(error) if isinstance(error, str) else error
    return F.to_json(F.struct(_attr(F.to_json(sf)).alias("source_files"),
                              _attr(F.lit("failed")).alias("status"),
                              _attr(er).alias("error")))


def _attr_value(v: Column, name: str) -> Column:
    return F.coalesce(F.try_variant_get(v, f"$.MessageAttributes.{name}.Value", "string"),
                      F.try_variant_get(v, f"$.MessageAttributes.{name}.StringValue", "string"))


def parse_notice_body(body) -> Column:
    """Struct ``(status, source_files, s3_output_path, error, malformed)`` of one body."""
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(b)
    attrs = F.try_variant_get(v, "$.MessageAttributes", "variant")
    has_attrs = F.coalesce(F.startswith(F.schema_of_variant(attrs), F.lit("OBJECT")), F.lit(False))
    sf_text = _attr_value(v, "source_files")
    sf = F.try_variant_get(F.try_parse_json(sf_text), "$", "array<string>")
    malformed = ~has_attrs | sf.isNull()
    ok = ~malformed
    return F.struct(F.when(ok, _attr_value(v, "status")).alias("status"),
                    F.when(ok, sf).alias("source_files"),
                    F.when(ok, _attr_value(v, "s3_output_path")).alias("s3_output_path"),
                    F.when(ok, _attr_value(v, "error")).alias("error"),
                    malformed.alias("malformed"))


def first_deliveries(notices: DataFrame) -> DataFrame:
    """Each notice id once, from its earliest delivery (later copies are redeliveries)."""
    return notices.groupBy("notice_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("body", F.struct("received_at", "body")).alias("body"))


def parse_notices(notices: DataFrame) -> DataFrame:
    """Delivered notices decoded to typed columns, once per notice id."""
    p = first_deliveries(notices).withColumn("_p", parse_notice_body("body"))
    return p.select("notice_id", "received_at", F.col("_p.status").alias("status"),
                    F.col("_p.source_files").alias("source_files"),
                    F.col("_p.s3_output_path").alias("s3_output_path"),
                    F.col("_p.error").alias("error"), F.col("_p.malformed").alias("malformed"))
