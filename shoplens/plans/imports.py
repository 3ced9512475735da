"""Typed import of landed CSV rows and merges into the shop tables.

Landed rows arrive as text exactly as received. Each field is trimmed and
parsed with built-in expressions (regular expressions plus ``try_`` casts, so
a bad value yields null instead of failing the job); a row is valid only when
every field parses. Invalid rows go to quarantine with the names of the
fields that failed. Merges keep, per key, the latest landed version by
(received_at, file_name, row_no), as one aggregate over the union of stored
and landed rows: a single shuffle on the key, over tasks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.rows import distinct_by_key, tasks_for
from shoplens.schema import CUSTOMERS, MAX_LENGTHS, MONEY, ORDER_LINES

POSITION = ["file_name", "row_no", "received_at"]
LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

_DIGITS = r"^[0-9]+$"
_SIGNED_DIGITS = r"^-?[0-9]+$"
_PRICE = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_id(text: Column) -> Column:
    """Plain decimal digits fitting bigint, else null."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Optional '-' then digits, fitting int, else null."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Optional '-', one to eight digits, optionally '.' and one or two digits, else null."""
    return F.when(text.rlike(_PRICE), text.try_cast(MONEY))


def parse_date(text: Column) -> Column:
    """'yyyy-MM-dd' naming a real calendar day, else null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _is_marker(text: Column) -> Column:
    return (text == F.lit("")) | (F.upper(text) == F.lit("NULL"))


def parse_text(text: Column, max_len: int) -> Column:
    """Trimmed text that is present, not a null marker and at most ``max_len`` code points."""
    return F.when(~_is_marker(text) & (F.char_length(text) <= max_len), text)


def _checked(raw: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Landed rows with parsed columns and the list of fields that failed to parse."""
    failed = F.filter(
        F.array(*[F.when(F.col(f"__p_{c}").isNull(), F.lit(c)) for c in parsed]),
        lambda x: x.isNotNull(),
    )
    rows = raw.select(*POSITION, *[expr.alias(f"__p_{c}") for c, expr in parsed.items()])
    return rows.withColumn("failed_columns", failed)


def _split(checked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    ok = F.size("failed_columns") == 0
    valid = checked.where(ok).select(*POSITION, *[F.col(f"__p_{c}").alias(c) for c in columns])
    quarantine = checked.where(~ok).select("file_name", "row_no", "received_at", "failed_columns")
    return valid, quarantine


def parse_line_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed order-line rows as they come (no deduplication): (valid, quarantined)."""
    t = {c: strip_space(F.col(c)) for c in LINE_COLUMNS}
    parsed = {
        "order_item_id": parse_id(t["order_item_id"]),
        "order_id": parse_id(t["order_id"]),
        "customer_id": parse_id(t["customer_id"]),
        "product_id": parse_id(t["product_id"]),
        "quantity": parse_int(t["quantity"]),
        "unit_price_at_order": parse_price(t["unit_price_at_order"]),
        "order_date": parse_date(t["order_date"]),
    }
    return _split(_checked(landed, parsed), LINE_COLUMNS)


def _landed_once(landed: DataFrame) -> DataFrame:
    """Landed rows without repeats. Dealt out first: rows of text are sorted where they are compared."""
    position = ["file_name", "row_no"]
    return distinct_by_key(landed.repartition(tasks_for(landed), *position), position)


def import_line_files(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed order-line rows: (valid typed rows, quarantined rows with failing fields).

    Repeated landing rows (same file and row number) give one row.
    """
    return parse_line_rows(_landed_once(landed))


def import_customer_files(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed customer rows: (valid typed, trimmed rows, quarantined rows)."""
    t = {c: strip_space(F.col(c)) for c in CUSTOMER_COLUMNS}
    limits = MAX_LENGTHS["customers"]
    parsed = {
        "customer_id": parse_id(t["customer_id"]),
        **{c: parse_text(t[c], limits[c]) for c in ("first_name", "last_name", "email", "country")},
        "signup_date": parse_date(t["signup_date"]),
    }
    return _split(_checked(_landed_once(landed), parsed), CUSTOMER_COLUMNS)


def merge_latest(stored: DataFrame, valid: DataFrame, key: str, columns: list[str], tasks: int) -> DataFrame:
    """Stored rows replaced or extended by the latest valid landed row per key.

    Stored rows rank below any landed row; among landed rows the latest wins.
    One aggregate over the union: copies of stored rows collapse, and
    repeating the merge with the same landings gives the same table. Rows
    are sorted to be compared, so they are dealt over ``tasks`` before, not
    sorted by file.
    """
    never = F.lit(None).cast("timestamp")
    ranked_stored = stored.select(
        F.lit(0).alias("__src"), never.alias("received_at"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("row_no"), *columns,
    )
    ranked_landed = valid.select(F.lit(1).alias("__src"), "received_at", "file_name", "row_no", *columns)
    both = ranked_stored.unionByName(ranked_landed).repartition(tasks, key)
    packed = F.struct("__src", "received_at", "file_name", "row_no",
                      *[F.col(c) for c in columns if c != key])
    merged = both.groupBy(key).agg(F.max(packed).alias("__v"))
    return merged.select(*[F.col(key) if c == key else F.col(f"__v.{c}").alias(c) for c in columns])


def upsert_order_lines(lines: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged order lines, quarantined landed rows)."""
    valid, quarantine = import_line_files(landed)
    return merge_latest(lines, valid, "order_item_id", LINE_COLUMNS, tasks_for(lines, landed)), quarantine


def upsert_customers(customers: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged customers, quarantined landed rows); unchanged customers stay as stored."""
    valid, quarantine = import_customer_files(landed)
    return merge_latest(customers, valid, "customer_id", CUSTOMER_COLUMNS, tasks_for(customers, landed)), quarantine


#: Other spellings of a value, as (pattern, meaning); they match no text that is valid already.
SPELLINGS = {
    "quantity": [(r"^(-?[0-9]+)\.0+$", "$1")],
    "unit_price_at_order": [
        (r"^\$(-?[0-9])", "$1"),
        (r"^(-?[0-9]{1,3}),([0-9]{3})(\.[0-9]+)?$", "$1$2$3"),
        (r"^(-?[0-9]{1,3}),([0-9]{3}),([0-9]{3})(\.[0-9]+)?$", "$1$2$3$4")],
    "order_date": [
        (r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$", "$1-$2-$3"),
        (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1"),
        (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", "$1")],
}


def respelled(landed: DataFrame) -> DataFrame:
    """Landed line rows with '2.0', '$1,299.00', '14/07/2025' and the like in their plain form.

    ``respelled`` tells which rows changed; those were invalid as they landed. Texts that fit
    none of the known spellings stay, so nothing is guessed.
    """
    plain = {}
    for column, spellings in SPELLINGS.items():
        plain[column] = strip_space(F.col(column))
        for pattern, meaning in spellings:
            plain[column] = F.regexp_replace(plain[column], pattern, meaning)
    changed = F.array(*[~text.eqNullSafe(strip_space(F.col(c))) for c, text in plain.items()])
    return landed.withColumn("respelled", F.array_contains(changed, True)).withColumns(plain)


def repair_quarantined_lines(lines: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(repaired rows, merged order lines, rows still in quarantine).

    The merged lines are those that would stand had the repaired rows been valid on arrival.
    """
    plain = respelled(landed)
    repaired, _ = import_line_files(plain.where("respelled"))
    merged, quarantine = upsert_order_lines(lines, plain)
    return repaired, merged, quarantine


def _trimmed_sql(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _valid_lines_sql(source: str = "line_imports") -> str:
    """DuckDB statement of the valid landed line rows (one per landing row)."""
    t = {c: _trimmed_sql(c) for c in LINE_COLUMNS}
    return f"""
SELECT file_name, row_no, received_at,
  CASE WHEN regexp_full_match({t['order_item_id']}, '[0-9]+') THEN TRY_CAST({t['order_item_id']} AS BIGINT) END AS order_item_id,
  CASE WHEN regexp_full_match({t['order_id']}, '[0-9]+') THEN TRY_CAST({t['order_id']} AS BIGINT) END AS order_id,
  CASE WHEN regexp_full_match({t['customer_id']}, '[0-9]+') THEN TRY_CAST({t['customer_id']} AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match({t['product_id']}, '[0-9]+') THEN TRY_CAST({t['product_id']} AS BIGINT) END AS product_id,
  CASE WHEN regexp_full_match({t['quantity']}, '-?[0-9]+') THEN TRY_CAST({t['quantity']} AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match({t['unit_price_at_order']}, '-?[0-9]{{1,8}}([.][0-9]{{1,2}})?')
       THEN TRY_CAST({t['unit_price_at_order']} AS DECIMAL(10,2)) END AS unit_price_at_order,
  CASE WHEN regexp_full_match({t['order_date']}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST({t['order_date']} AS DATE) END AS order_date
FROM (SELECT DISTINCT * FROM {source})
"""


IMPORT_LINE_FILES_SQL = f"""
SELECT * FROM ({_valid_lines_sql()})
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
  AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price_at_order IS NOT NULL
  AND order_date IS NOT NULL
"""


def _text_ok_sql(col: str, n: int) -> str:
    t = _trimmed_sql(col)
    return (f"CASE WHEN {t} <> '' AND upper({t}) <> 'NULL' AND length({t}) <= {n} "
            f"THEN {t} END AS {col}")


IMPORT_CUSTOMER_FILES_SQL = f"""
SELECT * FROM (
  SELECT file_name, row_no, received_at,
    CASE WHEN regexp_full_match({_trimmed_sql('customer_id')}, '[0-9]+')
         THEN TRY_CAST({_trimmed_sql('customer_id')} AS BIGINT) END AS customer_id,
    {_text_ok_sql('first_name', 50)}, {_text_ok_sql('last_name', 50)},
    {_text_ok_sql('email', 100)}, {_text_ok_sql('country', 50)},
    CASE WHEN regexp_full_match({_trimmed_sql('signup_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST({_trimmed_sql('signup_date')} AS DATE) END AS signup_date
  FROM (SELECT DISTINCT * FROM customer_imports))
WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND email IS NOT NULL AND country IS NOT NULL AND signup_date IS NOT NULL
"""

LATEST_LANDED_LINES_SQL = f"""
SELECT order_item_id, order_id, customer_id, product_id, quantity, unit_price_at_order,
       order_date, received_at
FROM ({IMPORT_LINE_FILES_SQL})
QUALIFY row_number() OVER (PARTITION BY order_item_id
                           ORDER BY received_at DESC, file_name DESC, row_no DESC) = 1
"""

UPSERT_ORDER_LINES_SQL = f"""
WITH landed AS ({LATEST_LANDED_LINES_SQL})
SELECT order_item_id, order_id, customer_id, product_id, quantity, unit_price_at_order, order_date
FROM landed
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM order_lines)
WHERE order_item_id NOT IN (SELECT order_item_id FROM landed)
"""

UPSERT_CUSTOMERS_SQL = f"""
WITH landed AS (
  SELECT customer_id, first_name, last_name, email, country, signup_date
  FROM ({IMPORT_CUSTOMER_FILES_SQL})
  QUALIFY row_number() OVER (PARTITION BY customer_id
                             ORDER BY received_at DESC, file_name DESC, row_no DESC) = 1)
SELECT * FROM landed
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM customers)
WHERE customer_id NOT IN (SELECT customer_id FROM landed)
"""


def _respelled_sql() -> str:
    texts = {c: _trimmed_sql(c) for c in SPELLINGS}
    for column, spellings in SPELLINGS.items():
        for pattern, meaning in spellings:
            texts[column] = f"regexp_replace({texts[column]}, '{pattern}', '{meaning.replace('$', chr(92))}')"
    return "(SELECT * REPLACE (" + ", ".join(f"{text} AS {c}" for c, text in texts.items()) + ") FROM line_imports)"


REPAIR_QUARANTINED_LINES_SQL = f"""
SELECT * FROM ({_valid_lines_sql(_respelled_sql())})
WHERE order_item_id + order_id + customer_id + product_id + quantity + unit_price_at_order IS NOT NULL
  AND order_date IS NOT NULL
EXCEPT {IMPORT_LINE_FILES_SQL}
"""
