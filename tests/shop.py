"""A twelve-line shop small enough to check by hand.

Made-up rows for the tests: a two-line order, a month with no sales, a year
boundary, a leap day, a spend tie, repeated names, a customer who never buys
and a product that never sells.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shoplens.schema import CUSTOMERS, ORDER_LINES, PRODUCTS

AS_OF = dt.date(2024, 6, 30)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


CUSTOMER_ROWS = [
    (1, "Ada", "Moss", "ada@example.com", "Chile", d("2023-01-10")),
    (2, "Bo", "O'Neil", "bo@example.com", "Ireland", d("2023-02-10")),
    (3, "Cy", "Park", "cy@example.com", "Korea, Republic of", d("2023-03-10")),
    (4, "Di", "Vale", "di@example.com", "Ghana", d("2023-04-10")),
    (5, "Di", "Vale", "di2@example.com", "Peru", d("2023-05-10")),
    (6, "Ed", "Wu", "ed@example.com", "Canada", d("2023-06-10")),
]

PRODUCT_ROWS = [
    (1, "Steel Flask", "Kitchen", D("60.00")),
    (2, "Steel Flask", "Outdoors", D("20.00")),
    (3, "Note Pad", "Paper", D("4.99")),
    (4, "Floor Lamp", "Home", D("99.99")),
]

LINE_ROWS = [
    (1, 1001, 1, 1, 1, D("60.00"), d("2023-11-05")),
    (2, 1002, 1, 1, 1, D("60.00"), d("2023-12-05")),
    (3, 1003, 1, 1, 1, D("60.00"), d("2023-12-31")),
    (4, 1004, 1, 1, 1, D("60.00"), d("2024-01-01")),
    (5, 1005, 1, 1, 1, D("60.00"), d("2024-01-15")),
    (6, 1006, 2, 2, 2, D("19.00"), d("2024-01-15")),
    (7, 1006, 2, 3, 1, D("4.99"), d("2024-01-15")),
    (8, 1007, 2, 3, 3, D("4.75"), d("2024-02-29")),
    (9, 1008, 2, 2, 1, D("20.00"), d("2024-05-01")),
    (10, 1009, 3, 2, 1, D("20.00"), d("2024-03-01")),
    (11, 1010, 4, 2, 1, D("20.00"), d("2024-03-02")),
    (12, 1011, 5, 3, 2, D("4.99"), d("2024-06-30")),
]


def frames(spark, customers=None, products=None, lines=None):
    return (
        spark.createDataFrame(customers if customers is not None else CUSTOMER_ROWS, CUSTOMERS),
        spark.createDataFrame(products if products is not None else PRODUCT_ROWS, PRODUCTS),
        spark.createDataFrame(lines if lines is not None else LINE_ROWS, ORDER_LINES),
    )
