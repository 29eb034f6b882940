"""Queries that analyze the coefficients of the stored linear model."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.models.features import WORD_COUNTS
from quillprint.operators import coefficients as explain
from quillprint.operators.terms import count_known_terms, top_terms
from quillprint.plans.inputs import load_linear_coefficients, passages
from quillprint.plans.sql_parts import COEFFICIENTS_CTE, WORD_ROWS_CTE
from quillprint.sources.tables import read_table

_MOMENTS_CTE = f"""{COEFFICIENTS_CTE},
moments AS (
    SELECT term, avg(coefficient) AS mean_coefficient, stddev_pop(coefficient) AS std_dev
    FROM coefficients GROUP BY term),
discriminative AS (
    SELECT row_number() OVER (ORDER BY round(std_dev, 9) DESC, term)::INTEGER AS rank, term, std_dev
    FROM moments QUALIFY rank <= 100)"""

_FREQUENT_TERMS_CTE = f"""{WORD_ROWS_CTE},
known_counts AS (
    SELECT term, count(*) AS frequency FROM word_rows JOIN linear_terms ON word = term GROUP BY 1),
frequent AS (
    SELECT row_number() OVER (ORDER BY frequency DESC, term)::INTEGER AS rank, term, frequency
    FROM known_counts QUALIFY rank <= 100)"""

_RANKED_CONTRASTS = """
SELECT author, side, row_number() OVER (
           PARTITION BY author, side ORDER BY sign * round(difference, 9), term)::INTEGER AS rank,
       term, coefficient, mean_coefficient, difference
FROM (SELECT *, coefficient - mean_coefficient AS difference,
             unnest(['for', 'against']) AS side, unnest([-1, 1]) AS sign FROM with_means)
QUALIFY rank <= 10"""

_MIN_MAX_SCALED_STD_DEV = """coalesce(
    (std_dev - min(std_dev) OVER ()) / nullif(max(std_dev) OVER () - min(std_dev) OVER (), 0), 0)"""


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coefficient with its author and term."""
    return load_linear_coefficients(spark, data_dir).drop("intercept")


COEFFICIENT_TABLE_SQL = f"WITH {COEFFICIENTS_CTE} SELECT * FROM coefficients"


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's ten highest and ten lowest terms by coefficient."""
    return explain.extreme_terms(load_linear_coefficients(spark, data_dir))


CLASS_TOP_TERMS_SQL = f"""
WITH {COEFFICIENTS_CTE}
SELECT author, side,
       row_number() OVER (PARTITION BY author, side ORDER BY sign * coefficient, term)::INTEGER
           AS rank, term, coefficient
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS sign FROM coefficients)
QUALIFY rank <= 10"""


def class_contrast_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's terms with coefficients furthest above and below the all-author mean."""
    return explain.contrast_terms(load_linear_coefficients(spark, data_dir))


CLASS_CONTRAST_TERMS_SQL = f"""
WITH {_MOMENTS_CTE}, with_means AS (SELECT * FROM coefficients JOIN moments USING (term))
{_RANKED_CONTRASTS}"""


def rival_contrast_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's corpus terms with coefficients furthest from the other authors' mean."""
    in_corpus = load_linear_coefficients(spark, data_dir).join(
        _count_model_terms(spark, data_dir), "term", "semi"
    )
    return explain.contrast_terms(in_corpus, exclude_self=True)


RIVAL_CONTRAST_TERMS_SQL = f"""
WITH {COEFFICIENTS_CTE}, {_FREQUENT_TERMS_CTE},
with_means AS (
    SELECT *, coalesce(avg(coefficient) OVER (
        PARTITION BY term ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        EXCLUDE CURRENT ROW), 0) AS mean_coefficient
    FROM coefficients SEMI JOIN known_counts USING (term))
{_RANKED_CONTRASTS}"""


def coefficient_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's coefficients for the corpus's 100 most frequent in-vocabulary terms."""
    frequent_terms = top_terms(_count_model_terms(spark, data_dir))
    return explain.heatmap(load_linear_coefficients(spark, data_dir), frequent_terms)


COEFFICIENT_HEATMAP_SQL = f"""
WITH {COEFFICIENTS_CTE}, {_FREQUENT_TERMS_CTE}
SELECT author, rank AS term_rank, term, coefficient FROM coefficients JOIN frequent USING (term)"""


def coefficient_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap for plotting: one row per author, one column per frequency rank."""
    return explain.heatmap_grid(coefficient_heatmap(spark, data_dir))


_RANK_COLUMNS = (
    f"max(coefficient) FILTER (term_rank = {i}) AS rank_{i}" for i in range(1, 101)
)

COEFFICIENT_GRID_SQL = f"""
SELECT author, {", ".join(_RANK_COLUMNS)} FROM ({COEFFICIENT_HEATMAP_SQL}) GROUP BY author"""


def term_mean_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's mean coefficient across authors, with its corpus frequency."""
    counts = _count_model_terms(spark, data_dir)
    return explain.means_with_frequency(
        load_linear_coefficients(spark, data_dir), counts
    )


TERM_MEAN_COEFFICIENT_SQL = f"""
WITH {_MOMENTS_CTE}, {_FREQUENT_TERMS_CTE}
SELECT term, coalesce(frequency, 0) AS frequency, mean_coefficient
FROM moments LEFT JOIN known_counts USING (term)"""


def frequent_term_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient standard deviation of the 100 most frequent in-vocabulary terms."""
    frequent_terms = top_terms(_count_model_terms(spark, data_dir))
    return explain.frequent_spread(
        load_linear_coefficients(spark, data_dir), frequent_terms
    )


FREQUENT_TERM_SPREAD_SQL = f"""
WITH {_MOMENTS_CTE}, {_FREQUENT_TERMS_CTE}
SELECT rank, term, frequency, std_dev, {_MIN_MAX_SCALED_STD_DEV} AS scaled
FROM frequent JOIN moments USING (term)"""


def discriminative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 terms with the highest coefficient standard deviation across authors."""
    return explain.most_discriminative(load_linear_coefficients(spark, data_dir))


DISCRIMINATIVE_TERMS_SQL = f"""
WITH {_MOMENTS_CTE}
SELECT *, coalesce(std_dev / nullif(max(std_dev) OVER (), 0), 0) AS scaled FROM discriminative"""


def scaled_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the coefficient standard deviation of every in-vocabulary corpus term."""
    moments = explain.term_moments(load_linear_coefficients(spark, data_dir))
    term_stats = moments.join(_count_model_terms(spark, data_dir), "term")
    return explain.scale_spread(term_stats.select("term", "frequency", "std_dev"))


SCALED_SPREAD_SQL = f"""
WITH {_MOMENTS_CTE}, {_FREQUENT_TERMS_CTE}
SELECT term, frequency, std_dev, {_MIN_MAX_SCALED_STD_DEV} AS scaled
FROM moments JOIN known_counts USING (term)"""


def term_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the most frequent and most discriminative terms."""
    frequent_terms = top_terms(_count_model_terms(spark, data_dir))
    return explain.set_difference(frequent_terms, discriminative_terms(spark, data_dir))


TERM_SET_DIFFERENCE_SQL = f"""
WITH {_MOMENTS_CTE}, {_FREQUENT_TERMS_CTE}
SELECT term, 'frequent_only' AS side FROM frequent ANTI JOIN discriminative USING (term)
UNION ALL
SELECT term, 'discriminative_only' FROM discriminative ANTI JOIN frequent USING (term)"""


def _count_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    vocabulary = read_table(spark, data_dir, "linear_terms")
    return count_known_terms(
        passages(spark, data_dir), WORD_COUNTS.tokens(), vocabulary
    )
