"""DuckDB equivalents of the corpus jobs that are expressible in SQL, with default parameters."""


def _lowercase_words_sql(table: str, key_col: str) -> str:
    lowered = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    words = rf"regexp_extract_all(coalesce({lowered}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
    return f"(SELECT {key_col}, {words} AS words FROM {table})"


BENCHMARK_CONTAMINATION = f"""
WITH docs AS {_lowercase_words_sql("documents", "doc_id")},
phrases AS (
    SELECT item_id::VARCHAR AS item, words[place:place + 9] AS phrase
    FROM (
        SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place
        FROM {_lowercase_words_sql("benchmark", "item_id")} WHERE len(words) > 0
    )
),
windows AS (
    SELECT doc_id, place, unnest((SELECT list(DISTINCT len(phrase)) FROM phrases)) AS width,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS word
        FROM windows JOIN phrases ON phrase = ahead[:width]
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

WORDS_WITHOUT_REPEATS = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    )) AS content
    FROM words
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM (
        SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY content) > 1 AS repeats
        FROM windows
    )
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
