"""Small typed tables built inside tests.

Rows are given as dicts; missing columns are null. Tables whose reports take
the first value in input order get ``source_ordinal`` from the row position.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from mercado.sources.schemas import ORDERED_TABLES, ORDINAL, SCHEMAS, TABLE_NAMES

ORDINAL_TYPE = T.StructType([T.StructField("file", T.StringType()),
                             T.StructField("row", T.LongType())])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    fields = list(schema.fields)
    data = []
    for i, r in enumerate(rows):
        unknown = set(r) - {f.name for f in fields}
        assert not unknown, f"unknown columns for {name}: {unknown}"
        values = []
        for f in fields:
            v = r.get(f.name)
            if isinstance(f.dataType, T.DecimalType):
                v = money(v)
            elif isinstance(f.dataType, T.TimestampNTZType) and isinstance(v, str):
                v = ts(v)
            values.append(v)
        if name in ORDERED_TABLES:
            values.append(("test", i))
        data.append(tuple(values))
    if name in ORDERED_TABLES:
        schema = T.StructType([*fields, T.StructField(ORDINAL, ORDINAL_TYPE)])
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]):
    """All nine tables; those not given are empty."""
    return {name: table(spark, name, rows.get(name, [])) for name in TABLE_NAMES}


def order(order_id, customer_id=None, status="delivered", purchase="2018-01-01 10:00:00",
          approved="2018-01-01 11:00:00", carrier="2018-01-03 10:00:00",
          delivered="2018-01-10 10:00:00", estimated="2018-01-12 00:00:00") -> dict:
    return {"order_id": order_id, "customer_id": customer_id or f"c-{order_id}",
            "order_status": status, "order_purchase_timestamp": purchase,
            "order_approved_at": approved, "order_delivered_carrier_date": carrier,
            "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated}
