"""Book-level reports: sales against ratings, price and rating distributions, books
that never sell, and which reviews come from verified buyers.

Reviews and order lines are each reduced to one row per book (or per book and star)
before they meet the catalogue, so joins move catalogue-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.missing import present
from shelfwise.operators import cleaning as rules
from shelfwise.operators.baskets import book_pairs
from shelfwise.operators.ranking import grouped_median
from shelfwise.plans.nightly import cleaned
from shelfwise.plans.sqltext import BASE_CTES, p
from shelfwise.sources.exports import read_exports


# ---------------------------------------------------------------- sales vs ratings

def book_sales_and_ratings(enriched: DataFrame, valid_reviews: DataFrame) -> DataFrame:
    """Per book with sales or valid reviews: copies, revenue, reviews, mean rating and
    the share of five-star ratings."""
    sales = (enriched.groupBy("book_id")
             .agg(F.sum("quantity").alias("copies"), F.sum("revenue").alias("_rev")))
    ratings = (valid_reviews.groupBy("book_id")
               .agg(F.count("rating").alias("_n"), F.sum("rating").alias("_sum"),
                    F.count_if(F.col("rating") == 5).alias("_five")))
    joined = sales.join(ratings, "book_id", "full")
    return joined.select(
        "book_id", "copies", F.col("_rev").cast("double").alias("revenue"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("reviews"),
        (F.col("_sum") / F.col("_n")).alias("mean_rating"),
        (F.col("_five") / F.col("_n")).alias("five_star_share"))


def run_book_sales_and_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return book_sales_and_ratings(t.orders, t.reviews)


BOOK_SALES_AND_RATINGS_SQL = BASE_CTES + """,
s AS (SELECT book_id, SUM(quantity) AS copies, SUM(revenue) AS rev FROM enriched GROUP BY book_id),
r AS (SELECT book_id, COUNT(rating) AS n, SUM(rating) AS total,
             COUNT(*) FILTER (WHERE rating = 5) AS five
      FROM valid_reviews GROUP BY book_id)
SELECT COALESCE(s.book_id, r.book_id) AS book_id, s.copies, CAST(s.rev AS DOUBLE) AS revenue,
       COALESCE(r.n, 0) AS reviews, r.total / r.n AS mean_rating, r.five / r.n AS five_star_share
FROM s FULL OUTER JOIN r ON s.book_id = r.book_id
"""


# ---------------------------------------------------------------- rating distribution

def rating_distribution_by_genre(priced_books: DataFrame, valid_reviews: DataFrame) -> DataFrame:
    """Reviews per genre and whole star (rating rounded down), with the genre share."""
    per_book = (valid_reviews.groupBy("book_id", F.floor("rating").cast("int").alias("stars"))
                .agg(F.count(F.lit(1)).alias("_n")))
    per = (priced_books.select("book_id", "genre").join(per_book, "book_id")
           .groupBy("genre", "stars").agg(F.sum("_n").alias("reviews")))
    total = F.sum("reviews").over(Window.partitionBy("genre"))
    return per.select("genre", "stars", F.col("reviews").cast("bigint").alias("reviews"),
                      (F.col("reviews") / total).alias("share"))


def run_rating_distribution_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return rating_distribution_by_genre(t.books, t.reviews)


RATING_DISTRIBUTION_BY_GENRE_SQL = BASE_CTES + """,
per AS (SELECT b.genre, CAST(floor(v.rating) AS INTEGER) AS stars, COUNT(*) AS reviews
        FROM priced_books b JOIN valid_reviews v ON v.book_id = b.book_id GROUP BY 1, 2)
SELECT genre, stars, reviews, reviews / SUM(reviews) OVER (PARTITION BY genre) AS share FROM per
"""


# ---------------------------------------------------------------- genre price stats

def genre_price_stats(priced_books: DataFrame) -> DataFrame:
    """Catalogue prices and lengths per genre (identical repeated rows once)."""
    books = priced_books.distinct()
    stats = (books.groupBy("genre")
             .agg(F.count(F.lit(1)).alias("books"),
                  F.min("price").cast("double").alias("min_price"),
                  F.max("price").cast("double").alias("max_price"),
                  (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
                  F.count_if(F.col("price") == 0).alias("zero_priced"),
                  (F.sum("pages").cast("double") / F.count("pages")).alias("avg_pages")))
    medians = grouped_median(books, ["genre"], "price", "median_price")
    return (stats.join(medians, stats["genre"].eqNullSafe(medians["genre"]), "left")
            .select(stats["genre"], "books", "min_price", "max_price", "avg_price",
                    "median_price", "zero_priced", "avg_pages"))


def run_genre_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return genre_price_stats(t.books)


GENRE_PRICE_STATS_SQL = BASE_CTES + """
SELECT genre, COUNT(*) AS books, CAST(MIN(price) AS DOUBLE) AS min_price,
       CAST(MAX(price) AS DOUBLE) AS max_price,
       CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price,
       MEDIAN(CAST(price AS DOUBLE)) AS median_price,
       COUNT(*) FILTER (WHERE price = 0) AS zero_priced,
       CAST(SUM(pages) AS DOUBLE) / COUNT(pages) AS avg_pages
FROM (SELECT DISTINCT * FROM priced_books) GROUP BY genre
"""


# ---------------------------------------------------------------- never ordered

def books_never_ordered(priced_books: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Priced books that no order line names (any customer, status or date)."""
    ordered = raw_orders.select(present("book_id").alias("book_id")) \
        .where(F.col("book_id").isNotNull()).distinct()
    return (priced_books.select("book_id", "title", "genre", "price").distinct()
            .join(ordered, "book_id", "left_anti"))


def run_books_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    e = read_exports(spark, source_dir)
    return books_never_ordered(rules.priced_books(e.books), e.orders)


BOOKS_NEVER_ORDERED_SQL = BASE_CTES + f"""
SELECT DISTINCT book_id, title, genre, price FROM priced_books b
WHERE NOT EXISTS (SELECT 1 FROM book_orders o WHERE {p('o.book_id')} = b.book_id)
"""


# ---------------------------------------------------------------- verified reviews

def review_verification(valid_reviews: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each valid review, verified when its author ordered the book on or before the
    review date; first_order is the earliest such order day regardless of the review."""
    firsts = (enriched.where(F.col("order_date").isNotNull())
              .groupBy("customer_id", "book_id")
              .agg(F.min("order_date").alias("first_order")))
    joined = valid_reviews.join(firsts, ["customer_id", "book_id"], "left")
    verified = F.coalesce(F.col("first_order") <= F.col("review_date"), F.lit(False))
    return joined.select("review_id", "customer_id", "book_id", "rating",
                         verified.alias("verified"), "first_order")


def run_review_verification(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return review_verification(t.reviews, t.orders)


REVIEW_VERIFICATION_SQL = BASE_CTES + """,
firsts AS (SELECT customer_id, book_id, MIN(order_date) AS first_order FROM enriched
           WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT v.review_id, v.customer_id, v.book_id, v.rating,
       COALESCE(f.first_order <= v.review_date, FALSE) AS verified, f.first_order
FROM valid_reviews v LEFT JOIN firsts f
  ON f.customer_id = v.customer_id AND f.book_id = v.book_id
"""


# ---------------------------------------------------------------- reviewer bias

def reviewer_bias(valid_reviews: DataFrame, min_reviews: int = 5,
                  min_abs_bias: float = 1.0) -> DataFrame:
    """Reviewers who rate consistently above or below other readers of the same books."""
    reviews = (valid_reviews.distinct()
               .where(F.col("customer_id").isNotNull() & F.col("book_id").isNotNull()))
    # stored first, so that Spark can split the bestseller's reviews in the join
    book_means = reviews.groupBy("book_id").agg(F.avg("rating").alias("_book_mean")).checkpoint()
    return (reviews.join(book_means, "book_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("rating").alias("mean_rating"),
                 F.avg(F.col("rating") - F.col("_book_mean")).alias("bias"))
            .where((F.col("reviews") >= min_reviews) & (F.abs("bias") >= min_abs_bias)))


def run_reviewer_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviewer_bias(cleaned(spark, source_dir)[1].reviews)


REVIEWER_BIAS_SQL = BASE_CTES + """,
r AS (SELECT DISTINCT * FROM valid_reviews WHERE customer_id IS NOT NULL AND book_id IS NOT NULL),
m AS (SELECT book_id, AVG(rating) AS book_mean FROM r GROUP BY book_id)
SELECT r.customer_id, COUNT(*) AS reviews, AVG(r.rating) AS mean_rating,
       AVG(r.rating - m.book_mean) AS bias
FROM r JOIN m ON m.book_id = r.book_id
GROUP BY r.customer_id HAVING COUNT(*) >= 5 AND abs(AVG(r.rating - m.book_mean)) >= 1.0
"""


# ---------------------------------------------------------------- monthly rating trend

def monthly_rating_trend(priced_books: DataFrame, valid_reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating per genre and month, with the mean over that month and
    the two before (weighted by reviews, over the months that have any)."""
    per_book = (valid_reviews.where(F.col("review_date").isNotNull())
                .groupBy("book_id", F.trunc("review_date", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))
    per = (priced_books.select("book_id", "genre").join(per_book, "book_id")
           .groupBy("genre", "month").agg(F.sum("_n").alias("reviews"),
                                          F.sum("_sum").alias("_sum")))
    idx = (F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("genre").orderBy(idx).rangeBetween(-2, 0)
    return per.select("genre", "month", F.col("reviews").cast("bigint").alias("reviews"),
                      (F.col("_sum") / F.col("reviews")).alias("mean_rating"),
                      (F.sum("_sum").over(w) / F.sum("reviews").over(w)).alias("mean_rating_3m"))


def run_monthly_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return monthly_rating_trend(t.books, t.reviews)


MONTHLY_RATING_TREND_SQL = BASE_CTES + """,
per AS (SELECT b.genre, date_trunc('month', v.review_date)::DATE AS month,
               COUNT(*) AS reviews, SUM(v.rating) AS total
        FROM priced_books b JOIN valid_reviews v ON v.book_id = b.book_id
        WHERE v.review_date IS NOT NULL GROUP BY 1, 2)
SELECT genre, month, reviews, total / reviews AS mean_rating,
       SUM(total) OVER w / SUM(reviews) OVER w AS mean_rating_3m
FROM per
WINDOW w AS (PARTITION BY genre ORDER BY year(month) * 12 + month(month)
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------- similarity

def book_similarity(valid_reviews: DataFrame, min_common: int = 3,
                    min_cosine: float = 0.5) -> DataFrame:
    """Pairs of books rated alike by the same readers (cosine over reader vectors).

    Each book is a vector of its readers' mean ratings. Books with at least
    ``min_common`` shared readers are paired, and their products summed in the same
    pass; norms use each book's full vector.
    """
    vec = (valid_reviews.where(F.col("customer_id").isNotNull() & F.col("book_id").isNotNull())
           .groupBy("customer_id", "book_id").agg(F.avg("rating").alias("r"))).checkpoint(eager=True)
    dots = book_pairs(vec.withColumnRenamed("r", "weight"), ["customer_id"], min_common)
    norms = vec.groupBy("book_id").agg(F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"))
    na = norms.select(F.col("book_id").alias("book_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("book_id").alias("book_b"), F.col("norm").alias("nb"))
    return (dots.join(na, "book_a").join(nb, "book_b")
            .select("book_a", "book_b", "common",
                    (F.col("product") / (F.col("na") * F.col("nb"))).alias("cosine"))
            .where(F.col("cosine") >= min_cosine))


def run_book_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    return book_similarity(cleaned(spark, source_dir)[1].reviews)


BOOK_SIMILARITY_SQL = BASE_CTES + """,
vec AS (SELECT customer_id, book_id, AVG(rating) AS r FROM valid_reviews
        WHERE customer_id IS NOT NULL AND book_id IS NOT NULL GROUP BY 1, 2),
norms AS (SELECT book_id, sqrt(SUM(r * r)) AS norm FROM vec GROUP BY book_id),
pairs AS (SELECT a.book_id AS book_a, b.book_id AS book_b, COUNT(*) AS common,
                 SUM(a.r * b.r) AS dot
          FROM vec a JOIN vec b ON a.customer_id = b.customer_id AND a.book_id < b.book_id
          GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT p.book_a, p.book_b, p.common, p.dot / (na.norm * nb.norm) AS cosine
FROM pairs p JOIN norms na ON na.book_id = p.book_a JOIN norms nb ON nb.book_id = p.book_b
WHERE p.dot / (na.norm * nb.norm) >= 0.5
"""
