"""SQL expressions and CTEs shared by the DuckDB versions of the queries."""

WORDS_EXPR = r"regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN_]{2,}')"

WHITESPACE_TOKENS_EXPR = r"""
CASE WHEN text IS NULL OR regexp_full_match(text, '[ \t-\r]+') THEN []
     ELSE string_split(rtrim(regexp_replace(lower(text), '[\t-\r]', ' ', 'g'), ' '), ' ') END"""

AUTHOR_EXPR = r"try_cast(regexp_extract(author, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER)"

WORD_ROWS_CTE = f"word_rows AS (SELECT passage_id, author, unnest({WORDS_EXPR}) AS word FROM passages)"

TOKEN_ROWS_CTE = f"""
pieces AS (SELECT passage_id, author, {WHITESPACE_TOKENS_EXPR} AS pieces FROM passages),
token_rows AS (
    SELECT * FROM (
        SELECT passage_id, author, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
        FROM pieces)
    WHERE token NOT IN (SELECT lower(word) FROM stop_words))"""

NGRAM_ROWS_CTE = f"""{TOKEN_ROWS_CTE},
ngram_rows AS (
    SELECT * FROM (
        SELECT passage_id, author, place, unnest([1, 2, 3]) AS n,
               unnest([token, token || ' ' || next, token || ' ' || next || ' ' || later]) AS ngram
        FROM (SELECT *, lead(token) OVER w AS next, lead(token, 2) OVER w AS later
              FROM token_rows WINDOW w AS (PARTITION BY passage_id ORDER BY place)))
    WHERE ngram IS NOT NULL)"""

VOCABULARIES_CTE = f"""{NGRAM_ROWS_CTE},
vocabularies AS (
    SELECT n, ngram, count(*) AS frequency, count(DISTINCT passage_id) AS doc_frequency,
           (row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, ngram) - 1)::INTEGER
               AS term_index
    FROM ngram_rows GROUP BY n, ngram QUALIFY term_index < 262144),
cells AS (
    SELECT passage_id, n, term_index, count(*)::INTEGER AS occurrences
    FROM ngram_rows JOIN vocabularies USING (n, ngram) GROUP BY ALL)"""

COEFFICIENTS_CTE = """
coefficients AS (
    SELECT author, term, term_index, coefficient
    FROM (SELECT author, unnest(weights) AS coefficient,
                 generate_subscripts(weights, 1) - 1 AS term_index FROM linear_classes)
    JOIN linear_terms USING (term_index))"""

NAMED_NODES_CTE = """
named_nodes AS (
    SELECT *, (left_id + right_id + term_index + threshold) IS NOT NULL AS is_split
    FROM tree_nodes LEFT JOIN tree_terms USING (term_index))"""

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,\n]*)'
_DECODE_LATIN_1_EXPR = """array_to_string(
    list_transform(regexp_extract_all(hex(content), '..'), lambda h: chr(('0x' || h)::INTEGER)),
    '')"""


def csv_records_cte(prefer_utf8: bool = False) -> str:
    """Build CTEs that parse ``corpus_files`` into ``records(file_id, text, author, n_fields)``."""
    content_expr = (
        f"coalesce(try(decode(content)), {_DECODE_LATIN_1_EXPR})"
        if prefer_utf8
        else _DECODE_LATIN_1_EXPR
    )
    return rf"""
lines AS (
    SELECT file_id, regexp_replace(unnest(
        regexp_extract_all({content_expr}, '(?:"[^"]*"|[^"\n])+')[2:]), '\r$', '') AS line
    FROM corpus_files),
fields AS (
    SELECT file_id, list_transform(
        regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines WHERE line <> ''),
records AS (
    SELECT file_id, nullif(fields[1], '') AS text, {AUTHOR_EXPR} AS author, len(fields) AS n_fields
    FROM (SELECT *, fields[2] AS author FROM fields))"""


def linear_ranking_cte(source_table: str, key: str) -> str:
    """Build CTEs that score ``source_table`` into ``ranking(<key>, candidate, score, rank, gap)``."""
    return f"""{COEFFICIENTS_CTE},
word_counts AS (
    SELECT {key}, term, count(*) AS occurrences
    FROM (SELECT {key}, unnest({WORDS_EXPR}) AS term FROM {source_table}) GROUP BY ALL),
addends AS (
    SELECT {key}, author, occurrences * coefficient AS addend
    FROM word_counts JOIN coefficients USING (term)
    UNION ALL
    SELECT {key}, unnest((SELECT list({{'author': author, 'addend': intercept}})
                          FROM linear_classes), recursive := true)
    FROM {source_table}),
ranking AS (
    SELECT *, row_number() OVER w::INTEGER AS rank, first(score) OVER w - score AS gap
    FROM (SELECT {key}, author AS candidate, sum(addend) AS score FROM addends GROUP BY ALL)
    WINDOW w AS (PARTITION BY {key} ORDER BY score DESC, candidate))"""
