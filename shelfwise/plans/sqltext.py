"""DuckDB SQL fragments that state the cleaning rules declaratively.

The report and job modules build their DuckDB statements from these pieces. Each query's
SQL is a plain statement over the raw exports (views named ``shoppers``, ``books``,
``book_orders``, ``book_reviews``, ``order_events``, ``shopper_updates``, ``shelf_entries``),
used by the tests to check the Spark plans row for row.
"""

from __future__ import annotations

from shelfwise.functions.missing import MISSING_TOKENS

TOKENS_SQL = "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"


def p(col: str) -> str:
    """SQL for a cell with missing tokens made NULL."""
    return f"(CASE WHEN {col} IN {TOKENS_SQL} THEN NULL ELSE {col} END)"


def date_of(col: str) -> str:
    """SQL parsing a yyyy-MM-dd text to DATE; NULL when missing or invalid."""
    return (f"(CASE WHEN regexp_full_match({p(col)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({p(col)}, '%Y-%m-%d') AS DATE) END)")


CUSTOMER_KEYS_CTE = f"""cust_keys AS (
  SELECT DISTINCT {p('customer_id')} AS customer_key FROM shoppers
  WHERE {p('customer_id')} IS NOT NULL)"""

CLEAN_CUSTOMERS_CTE = f"""clean_customers AS (
  SELECT {p('customer_id')} AS customer_id, {p('name')} AS name, {p('email')} AS email,
         {p('city')} AS city, {date_of('signup_date')} AS signup_date
  FROM shoppers)"""

PRICED_BOOKS_CTE = f"""priced_books AS (
  SELECT {p('book_id')} AS book_id, {p('title')} AS title, {p('author')} AS author,
         {p('genre')} AS genre, CAST({p('price')} AS DECIMAL(12,2)) AS price,
         CAST({p('pages')} AS BIGINT) AS pages
  FROM books WHERE {p('price')} IS NOT NULL)"""

ENRICHED_CTE = f"""enriched AS (
  SELECT {p('o.order_id')} AS order_id, {p('o.customer_id')} AS customer_id,
         {p('o.book_id')} AS book_id, TRY_CAST({p('o.quantity')} AS BIGINT) AS quantity,
         {date_of('o.order_date')} AS order_date, {p('o.status')} AS status,
         b.title, b.author, b.genre, b.price, b.pages,
         CAST(TRY_CAST({p('o.quantity')} AS BIGINT) * b.price AS DECIMAL(22,2)) AS revenue
  FROM book_orders o
  JOIN priced_books b ON {p('o.book_id')} = b.book_id
  JOIN cust_keys k ON {p('o.customer_id')} = k.customer_key)"""

VALID_REVIEWS_CTE = f"""valid_reviews AS (
  SELECT {p('review_id')} AS review_id, {p('customer_id')} AS customer_id,
         {p('book_id')} AS book_id, TRY_CAST({p('rating')} AS DOUBLE) AS rating,
         {date_of('review_date')} AS review_date
  FROM book_reviews
  WHERE TRY_CAST({p('rating')} AS DOUBLE) BETWEEN 1 AND 5)"""

BASE_CTES = "WITH " + ",\n".join([
    CUSTOMER_KEYS_CTE, CLEAN_CUSTOMERS_CTE, PRICED_BOOKS_CTE, ENRICHED_CTE, VALID_REVIEWS_CTE,
])
