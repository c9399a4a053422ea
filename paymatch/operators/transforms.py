"""Row cleaning and layout operators for the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymatch.feeds import (
    ACQUIRER,
    ACQUIRER_COLUMNS,
    CONTROL_RECORD_TYPES,
    GATEWAY,
    GATEWAY_COLUMNS,
    LEDGER_SCHEMA,
    Feed,
)
from paymatch.functions.codes import translate


def drop_control_records(gateway: DataFrame) -> DataFrame:
    """Keep gateway detail rows: record type neither 'H', 'T' nor NULL.

    The test is exact and case-sensitive, so 'h' or ' H' survive.  A NULL
    record type is dropped too, because ``NULL NOT IN (...)`` is not true.
    """
    return gateway.where(~F.col("gateway_record_type").isin(*CONTROL_RECORD_TYPES))


def map_types(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the feed's type column by the shared transaction type."""
    return df.withColumn(feed.type_column, translate(feed.type_column, feed.type_map))


def clean_gateway(gateway: DataFrame) -> DataFrame:
    """Gateway rows ready to load: control records dropped, codes mapped."""
    return map_types(drop_control_records(gateway), GATEWAY)


def clean_acquirer(acquirer: DataFrame) -> DataFrame:
    """Acquirer rows ready to load: type labels mapped (no row is dropped)."""
    return map_types(acquirer, ACQUIRER)


def clean(df: DataFrame, feed: Feed) -> DataFrame:
    return clean_gateway(df) if feed.name == "gateway" else clean_acquirer(df)


def conform_to_schema(df: DataFrame, schema: T.StructType = LEDGER_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema`` in one select.

    Missing columns become typed NULLs, extra columns are dropped, and the
    order follows the schema.  Columns already present are not cast.
    """
    present = set(df.columns)
    return df.select([
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def prefix_renames(columns: list[str]) -> dict[str, str]:
    """Short names used while a batch and the ledger sit side by side in a join.

    Every occurrence of 'acquirer_' becomes 'acq_' and of 'gateway_' becomes
    'gate_', so acquirer_acquirer_reference_number -> acq_acq_reference_number.
    """
    out = {}
    for name in columns:
        if name.startswith("acquirer_"):
            out[name] = name.replace("acquirer_", "acq_")
        elif name.startswith("gateway_"):
            out[name] = name.replace("gateway_", "gate_")
    return out


def rename_prefixes(df: DataFrame) -> DataFrame:
    """Rename acquirer_/gateway_ columns to acq_/gate_, keeping column order."""
    return df.withColumnsRenamed(prefix_renames(df.columns))


def as_value_arrays(df: DataFrame, keep_before: list[str] | None = None,
                    keep_between: list[str] | None = None,
                    keep_after: list[str] | None = None) -> DataFrame:
    """Pack the 20 gateway and 53 acquirer columns into two string arrays.

    A compact, order-preserving form of a ledger row for reports and
    comparisons; NULL elements are kept in place.
    """
    between = keep_between if keep_between is not None else ["ts", "record_key"]
    return df.select(
        *(keep_before or []),
        F.array(*[F.col(c) for c in GATEWAY_COLUMNS]).alias("gateway_values"),
        *between,
        F.array(*[F.col(c) for c in ACQUIRER_COLUMNS]).alias("acquirer_values"),
        *(keep_after or []),
    )
