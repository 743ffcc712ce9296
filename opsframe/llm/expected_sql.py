"""Brute-force DuckDB reference queries that tests use to compute the expected output of the corpus jobs."""

_WORDS_CTE = r"""
    split AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""


def _repeat_coverage_cte(ngram_size: int, partition_by: str) -> str:
    return f"""
    runs AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {ngram_size}),
    repeated AS (SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + {ngram_size})) AS place FROM repeated)"""


WORDS_LEFT_AFTER_REPEATS = f"""
    WITH {_WORDS_CTE}, {_repeat_coverage_cte(35, "run")},
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""

BASE_QUALITY_STATISTICS = rf"""
    WITH {_WORDS_CTE}, {_repeat_coverage_cte(3, "doc_id, run")},
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM split)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)"""

URL_VERDICTS = """
    WITH rules(rule_host, rule_path, verdict) AS (VALUES
        ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    parsed AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages),
    fitting AS (
        SELECT page_id, rule_host || rule_path AS rule, verdict
        FROM parsed JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1)
    SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN fitting USING (page_id)"""
