"""A small hand-written marketplace whose mart results are worked out by hand.

The ids, names and amounts are made up for the tests.  Customers c1 and c2 are
the same person u1; c3 (person u2) has no orders; seller s3 has no sales.

order  customer  purchased         delivered         estimated   items (seller, price+freight)       payments                 scores
o1     c1        2018-01-01 10:00  2018-01-10 12:00  2018-01-10  s1 100+10; s1 50+5; s2 150+15      credit_card 300; voucher 30  5, then 2
o2     c1        2018-01-11 09:00  2018-01-15 12:00  2018-01-20  s2 20+4                            boleto 24                3
o3     c1        2018-02-10 08:00  blank             2018-02-20  s2 40+6                            not_defined 46           none
o4     c2        2018-02-01 08:00  blank             2018-02-15  none                               none                     1
"""

from __future__ import annotations

from datetime import datetime

STAMP = datetime(2018, 3, 1, 3, 0, 0)

CUSTOMERS = [
    ("c1", "u1", "01037", "sao paulo", "SP"),
    ("c2", "u1", "01037", "sao paulo", "SP"),
    ("c3", "u2", "20000", "rio de janeiro", "RJ"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00", "2018-01-02 10:00:00", "2018-01-10 12:00:00", "2018-01-10 00:00:00"),
    ("o2", "c1", "delivered", "2018-01-11 09:00:00", "2018-01-11 10:00:00", "2018-01-12 09:00:00", "2018-01-15 12:00:00", "2018-01-20 00:00:00"),
    ("o3", "c1", "shipped", "2018-02-10 08:00:00", "2018-02-10 09:00:00", "2018-02-11 08:00:00", "", "2018-02-20 00:00:00"),
    ("o4", "c2", "shipped", "2018-02-01 08:00:00", "", "", "", "2018-02-15 00:00:00"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2018-01-03 10:00:00", "100.00", "10.00"),
    ("o1", "2", "p1", "s1", "2018-01-03 10:00:00", "50.00", "5.00"),
    ("o1", "3", "p2", "s2", "2018-01-03 10:00:00", "150.00", "15.00"),
    ("o2", "1", "p2", "s2", "2018-01-13 10:00:00", "20.00", "4.00"),
    ("o3", "1", "p3", "s2", "2018-02-12 10:00:00", "40.00", "6.00"),
]
PAYMENTS = [
    ("o1", "1", "credit_card", "3", "300.00"),
    ("o1", "2", "voucher", "1", "30.00"),
    ("o2", "1", "boleto", "1", "24.00"),
    ("o3", "1", "not_defined", "1", "46.00"),
]
REVIEWS = [
    ("r1", "o1", "5", "", "", "2018-01-11 00:00:00", "2018-01-12 00:00:00"),
    ("r2", "o1", "2", "", "", "2018-01-12 00:00:00", "2018-01-13 00:00:00"),
    ("r3", "o2", "3", "", "", "2018-01-16 00:00:00", "2018-01-17 00:00:00"),
    ("r4", "o4", "1", "", "", "2018-02-16 00:00:00", "2018-02-17 00:00:00"),
]
PRODUCTS = [
    ("p1", "cama_mesa", "10", "100", "1", "500", "10", "10", "10"),
    ("p2", "beleza", "10", "100", "1", "800", "20", "10", "10"),
    ("p3", "", "", "", "", "n/a", "5", "5", "5"),
]
SELLERS = [("s1", "01001", "sao paulo", "SP"), ("s2", "20001", "rio de janeiro", "RJ"), ("s3", "30001", "belo horizonte", "MG")]
TRANSLATION = [("cama_mesa", "bed_table"), ("beleza", "beauty")]
GEO = [("01037", "-23.5", "-46.6", "sao paulo", "SP")]


def landing_frames(spark) -> dict:
    """The fixture as landing DataFrames (all text plus a load stamp)."""
    from martlane.schemas import ENTITIES
    from pyspark.sql import types as T

    data = {
        "customers": CUSTOMERS,
        "order_headers": ORDERS,
        "order_items": ITEMS,
        "order_payments": PAYMENTS,
        "order_reviews": REVIEWS,
        "products": PRODUCTS,
        "sellers": SELLERS,
        "category_translation": TRANSLATION,
        "geolocation": GEO,
    }
    out = {}
    for e in ENTITIES:
        stamped = e.name != "category_translation"
        schema = e.string_schema()
        if stamped:
            schema = T.StructType(schema.fields + [T.StructField("_loaded_at", T.TimestampNTZType())])
        rows = [tuple(r) + ((STAMP,) if stamped else ()) for r in data[e.name]]
        out[e.name] = spark.createDataFrame(rows, schema)
    return out


def write_landing(spark, folder: str) -> str:
    """Write the fixture as a landing folder of Parquet tables and return the folder."""
    for name, df in landing_frames(spark).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
